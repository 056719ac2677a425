"""Near-duplicate detection using MinHash LSH, with every match verified on the full shingle sets.

Candidate pairs within a bucket are never enumerated, and bucket sizes are not capped:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket has a hub: the member with the most collisions. Signatures select at most two hubs
   per document, and only those pairs are verified. This connects most clusters at linear cost.
3. Buckets that still span multiple clusters are resolved exactly. A document that shares too few
   shingles with all other clusters combined cannot match any of them and is pruned; the rest are
   compared in tiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    min_by,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from millrace.frames import unique_column_name
from millrace.functions.columns import quoted, with_column_evaluated_once
from millrace.llm.columns import row_key
from millrace.llm.components import connected_components
from millrace.llm.minhash import (
    SimilarityConfig,
    estimate_similarity,
    shingle_set,
    sketch,
)
from millrace.llm.set_tiles import links_between_labels
from millrace.operators.joins import LookupTable, salted_join
from millrace.session import run_concurrently
from millrace.storage import materialize


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute one MinHash sketch per id, using the text with the lowest hash for duplicate ids."""
    rows = texts.select(
        "doc_id", "text_hash", sketch("text", similarity).alias("sketch")
    )
    deduplicated = rows.groupBy("doc_id").agg(
        count("*").alias("n_rows"),
        F.min("text_hash").alias("chosen_hash"),
        min_by("sketch", "text_hash").alias("sketch"),
    )
    fingerprint = concat_ws(":", F.hex("sketch.print_high"), F.hex("sketch.print_low"))
    return materialize(
        deduplicated.select(
            "doc_id",
            "n_rows",
            "chosen_hash",
            "sketch.n_shingles",
            "sketch.signature",
            fingerprint.alias("fingerprint"),
        )
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return `doc_id, original` for documents with the same shingle set as a lower-id document."""
    fingerprints = sketches.filter(col("n_shingles") > 0).select(
        "doc_id", "fingerprint"
    )
    originals = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), count("*").alias("size")
    )
    matched = salted_join(
        fingerprints, materialize(originals.filter(col("size") > 1)), "fingerprint"
    )
    return materialize(
        matched.filter(col("doc_id") != col("original")).select("doc_id", "original")
    )


def _assign_lsh_buckets(signatures: DataFrame) -> DataFrame:
    """Return `bucket, doc_id, size` for LSH buckets where at least two signatures share a band."""
    bands = signatures.select("doc_id", posexplode("signature").alias("band", "minima"))
    members = bands.select(xxhash64("band", "minima").alias("bucket"), "doc_id")
    shared_buckets = (
        members.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    return materialize(
        salted_join(members, materialize(shared_buckets), "bucket", sizes="size")
    )


def _compute_candidate_shingles(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `doc_id, shingles, n_shingles` for documents in at least one bucket."""
    candidates = LookupTable(members.select("doc_id").distinct(), "doc_id").join(
        texts, "left_semi"
    )
    deduplicated = candidates.groupBy("doc_id").agg(
        min_by("text", "text_hash").alias("text")
    )
    shingle_sets = with_column_evaluated_once(
        deduplicated, "shingles", shingle_set("text", similarity)
    )
    return materialize(
        shingle_sets.select(
            "doc_id", "shingles", size("shingles").cast("long").alias("n_shingles")
        )
    )


def _find_candidate_hubs(
    members: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `doc_id, hub` candidate pairs, at most two per document.

    Among hubs that meet the signature agreement threshold, select the most similar one and the
    one with the most collisions.
    """
    collisions = members.groupBy("doc_id").agg(F.sum("size").alias("collisions"))
    hubs = (
        members.join(collisions, "doc_id")
        .groupBy("bucket", "size")
        .agg(F.max(struct("collisions", col("doc_id").alias("hub"))).alias("central"))
        .select("bucket", "size", "central.*")
    )
    with_hubs = salted_join(
        members.drop("size"), materialize(hubs), "bucket", sizes="size"
    )
    pairs = materialize(
        with_hubs.filter(col("doc_id") != col("hub")).drop("bucket", "size").distinct()
    )
    with_signatures = salted_join(pairs, signatures.toDF("hub", "other"), "hub").join(
        signatures, "doc_id"
    )
    best_hubs = (
        F.max(struct(metric, "hub"))["hub"] for metric in ("share", "collisions")
    )
    return materialize(
        with_column_evaluated_once(
            with_signatures, "share", estimate_similarity("signature", "other")
        )
        .filter(col("share") >= similarity.least_agreement)
        .groupBy("doc_id")
        .agg(array_distinct(array(*best_hubs)).alias("hubs"))
        .select("doc_id", explode("hubs").alias("hub"))
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `doc_id, hub` pairs whose full shingle sets meet the similarity threshold."""
    hub_sets = shingle_sets.select(
        col("doc_id").alias("hub"), col("shingles").alias("other")
    )
    intersection_size = size(array_intersect("shingles", "other")).cast("long")
    joined = salted_join(pairs, hub_sets, "hub").join(shingle_sets, "doc_id")
    with_overlap = with_column_evaluated_once(joined, "shared", intersection_size)
    return with_overlap.filter(
        similarity.links(col("shared"), col("n_shingles"), size("other"))
    )


def _find_multi_label_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return labelled members of multi-label buckets with each bucket's minimum id and set size."""
    labelled = materialize(members.drop("size").join(labels, "doc_id"))
    bucket_stats = labelled.groupBy("bucket").agg(
        (F.min("label") != F.max("label")).alias("is_mixed"),
        F.min("doc_id").alias("first_id"),
        F.min("n_shingles").alias("least_set"),
        count("*").alias("size"),
    )
    return salted_join(
        labelled, materialize(bucket_stats.filter("is_mixed")), "bucket", sizes="size"
    )


def _filter_cross_label_candidates(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `doc_id, label, n_shingles` for documents sharing enough shingles with other labels.

    The filter uses an upper bound on similarity: the best possible match contains all the shared
    shingles, and as few others as the smallest set in the document's buckets allows.
    """
    doc_cols = ["doc_id", "label", "n_shingles", "least_set"]
    shingles = shingle_sets.select(*doc_cols, explode("shingles").alias("shingle"))
    shingle_stats = shingles.groupBy("shingle").agg(
        (F.min("label") != F.max("label")).alias("is_mixed"), count("*").alias("size")
    )
    return (
        salted_join(
            shingles,
            materialize(shingle_stats.filter("is_mixed")),
            "shingle",
            sizes="size",
        )
        .groupBy(*doc_cols)
        .count()
        .filter(
            similarity.links(
                col("count"), col("n_shingles"), greatest("count", "least_set")
            )
        )
        .drop("count", "least_set")
    )


def _with_component(
    documents: DataFrame, components: DataFrame, name: str
) -> DataFrame:
    """Add each document's component id as column `name`, defaulting to its own id."""
    joined = documents.join(components.toDF("doc_id", name), "doc_id", "left")
    return joined.withColumn(name, coalesce(name, "doc_id"))


def _relabel(rows: DataFrame, label: str, components: DataFrame) -> DataFrame:
    """Replace each id in column `label`, a potentially skewed join key, with its component id."""
    joined = salted_join(
        rows, components.withColumnRenamed("node", label), label, "left"
    )
    return joined.withColumn(label, coalesce("component", label)).select(*rows.columns)


def _find_remaining_links(
    members: DataFrame,
    labels: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return edges connecting all labels that have matching documents in a shared bucket."""
    shingles = shingle_sets.drop("n_shingles")
    unresolved = _find_multi_label_buckets(members, labels).groupBy(*labels.columns)
    with_min_size = shingles.join(
        unresolved.agg(F.min("least_set").alias("least_set")), "doc_id"
    )
    candidates = materialize(
        _filter_cross_label_candidates(materialize(with_min_size), similarity)
    )
    neighbours = _find_multi_label_buckets(members, candidates)
    comparison_groups = connected_components(neighbours, "doc_id", "first_id")
    assignments = _with_component(
        neighbours.select(*labels.columns).distinct(), comparison_groups, "area"
    )
    return links_between_labels(
        materialize(shingles.join(assignments, "doc_id")), similarity
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Cluster near-duplicates and return one sketch per id with its `component_id`."""
    texts = docs.filter(col(id_col).isNotNull()).select(
        col(id_col).cast("long").alias("doc_id"),
        col(text_col).alias("text"),
        xxhash64(text_col).alias("text_hash"),
    )
    sketches = _compute_sketches(texts, similarity)
    exact_duplicates = _find_exact_duplicates(sketches)
    signatures = sketches.filter(col("n_shingles") > 0).select("doc_id", "signature")
    members = _assign_lsh_buckets(
        signatures.join(exact_duplicates, "doc_id", "left_anti")
    )
    shingle_sets, pairs = run_concurrently(
        docs.sparkSession,
        lambda: _compute_candidate_shingles(texts, members, similarity),
        lambda: _find_candidate_hubs(members, signatures, similarity),
    )

    hub_components = connected_components(
        _verify_candidate_pairs(pairs, shingle_sets, similarity), "doc_id", "hub"
    )
    labels = materialize(
        _with_component(shingle_sets.drop("shingles"), hub_components, "label")
    )
    merged_labels = connected_components(
        _find_remaining_links(members, labels, shingle_sets, similarity),
        "label",
        "other_label",
    )
    components = materialize(
        _relabel(labels.drop("n_shingles"), "label", merged_labels).toDF(
            "node", "component"
        )
    )

    duplicate_components = _relabel(exact_duplicates, "original", components)
    return _with_component(
        sketches, components.union(duplicate_components), "component_id"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, kept` for each integer document id.

    `component_id` is the smallest id in the connected component, and that document is marked
    `kept`. Null or blank texts have no shingles and never match. Rows with a null id are dropped.
    Rows with the same id are treated as one document, using the text with the lowest hash. Other
    columns are ignored, and empty input produces empty output.
    """
    is_representative = col("doc_id") == col("component_id")
    clusters = _cluster_documents(docs, similarity, id_col, text_col)
    return clusters.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one unmodified row for each cluster's smallest id, even if that id has multiple rows.

    Rows with a null id are keyed by their text hash. Blank texts are not clustered and are kept.
    """
    key_col = unique_column_name("_key", docs)
    hash_col = unique_column_name("_choice", docs)
    keyed = docs.withColumn(key_col, row_key(id_col, text_col))
    clusters = _cluster_documents(keyed, similarity, key_col, text_col)

    # Look up only ids with rows to drop; a null hash means all rows for that id are dropped.
    is_representative = col("doc_id") == col("component_id")
    duplicates = clusters.filter(~is_representative | (col("n_rows") > 1))
    duplicate_lookup = LookupTable(
        duplicates.select(
            col("doc_id").alias(key_col),
            when(is_representative, col("chosen_hash")).alias(hash_col),
        ),
        key_col,
    )
    repeated_ids = LookupTable(
        duplicate_lookup.rows.filter(col(hash_col).isNotNull()), key_col, is_stored=True
    )
    deduplicated = (
        repeated_ids.join(keyed)
        .filter(xxhash64(text_col) == col(hash_col))
        .dropDuplicates([key_col])
    )
    columns = [quoted(name) for name in docs.columns]
    return (
        duplicate_lookup.join(keyed, "left_anti")
        .select(*columns)
        .union(deduplicated.select(*columns))
    )
