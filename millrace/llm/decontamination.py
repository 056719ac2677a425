"""Benchmark decontamination using a distributed positional inverted index.

The index stores one posting per word of the training texts. Phrase search starts with the rarest
terms: their posting lists are shifted by the terms' offsets in the phrase and intersected. Posting
lists for the more common terms are then read only for the remaining candidate documents.

Words are maximal runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
A term is a word's 64-bit hash. Null and empty texts have no words. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.frames import unique_column_name
from millrace.llm.columns import ascii_lower, null_to_empty, row_key
from millrace.operators.joins import LookupTable
from millrace.session import default_setting
from millrace.storage import materialize

WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
WINDOW_WORDS = 10

# Join postings in blocks of 2**_BLOCK_BITS positions so that long documents do not skew a join key.
_BLOCK_BITS = 6
# Fits a million terms per row group. Parquet falls back to plain encoding once the dictionary fills.
_DICTIONARY_BYTES = 8 << 20


def _extract_words(text_col: str) -> Column:
    return regexp_extract_all(null_to_empty(text_col), lit(WORD_PATTERN), 0)


def _hash_term(word: Column) -> Column:
    return xxhash64(ascii_lower(word))


def _explode_postings(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    words = docs.filter(col(id_col).isNotNull()).select(
        col(id_col).alias("doc_id"),
        posexplode_outer(_extract_words(text_col)).alias("position", "word"),
    )
    return words.select(_hash_term(col("word")).alias("term"), "doc_id", "position")


def build_postings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Build an index of `term, doc_id, position` rows that can be stored and searched repeatedly.

    The index keeps the input partitioning, so there is no shuffle or skew from hot terms. Posting
    lists are looked up with a join, so postings are streamed without sorting or buffering. A
    document with no words gets one posting with a null position. Rows with a null id are skipped,
    and rows that share an id are indexed as one document. Texts are never truncated, other columns
    are ignored, and empty input produces an empty index.
    """
    return _explode_postings(docs, id_col, text_col)


def materialize_index(index: DataFrame) -> DataFrame:
    """Write the index to shared storage with dictionary-encoded terms and return a scan of it."""
    dictionary_size = str(_DICTIONARY_BYTES)
    with default_setting(
        index.sparkSession, "parquet.dictionary.page.size", dictionary_size
    ):
        return materialize(index)


def extract_benchmark_phrases(
    benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return `item_id, phrase_id, terms` for each n-gram of `window` words in a benchmark item.

    Shorter items yield one phrase, and items with no words yield none. Equal phrases share an id.
    """
    items = benchmark.select(
        "item_id", transform(_extract_words("text"), _hash_term).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    return (
        items.filter(size("words") > 0)
        .select(
            "item_id",
            explode(transform(starts, lambda i: F.slice("words", i, window))).alias(
                "terms"
            ),
        )
        .select("item_id", xxhash64("terms").alias("phrase_id"), "terms")
        .distinct()
    )


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Rank each phrase's terms (`rarity` 1 is the rarest), dropping phrases with unindexed terms."""
    terms = (
        phrases.select("phrase_id", "terms")
        .distinct()
        .select(
            "phrase_id",
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "term"),
        )
    )
    query_terms = LookupTable(terms.select("term").distinct(), "term")
    frequencies = (
        query_terms.join(index.select("term"), "left_semi").groupBy("term").count()
    )
    phrase_window = Window.partitionBy("phrase_id")
    ranked = (
        LookupTable(frequencies, "term")
        .join(terms)
        .withColumns(
            {
                "rarity": row_number().over(phrase_window.orderBy("count", "offset")),
                "in_corpus": count("*").over(phrase_window),
            }
        )
    )
    return materialize(
        ranked.filter(col("in_corpus") == col("length")).drop("count", "in_corpus")
    )


def _intersect_postings(
    candidates: DataFrame, terms: DataFrame, index: DataFrame, slop: int
) -> DataFrame:
    """Keep candidates whose phrase's `terms` all occur within `slop` of their expected positions."""
    terms_by_phrase = terms.groupBy("phrase_id").agg(
        collect_list(struct("offset", "term")).alias("due")
    )
    expected_pos = col("start") + col("offset")
    blocks = sequence(
        shiftright(expected_pos - slop, _BLOCK_BITS),
        shiftright(expected_pos + slop, _BLOCK_BITS),
    )
    probes = (
        LookupTable(terms_by_phrase, "phrase_id")
        .join(candidates)
        .select(
            "doc_id", "phrase_id", "start", size("due").alias("n_terms"), inline("due")
        )
        .withColumn("block", explode(blocks))
    )
    postings = LookupTable(terms.select("term").distinct(), "term").join(
        index, "left_semi"
    )
    distance = F.abs(col("position") - expected_pos)
    candidate_cols = ["doc_id", "phrase_id", "start", "n_terms"]
    return (
        probes.join(
            postings.withColumn("block", shiftright("position", _BLOCK_BITS)),
            ["doc_id", "term", "block"],
        )
        .filter(distance <= slop)
        .groupBy(*candidate_cols, "offset")
        .agg(F.min(distance).alias("distance"))
        .groupBy(*candidate_cols)
        .agg(count("*").alias("found"), F.max("distance").alias("distance"))
        .filter(col("found") == col("n_terms"))
        .drop("found")
    )


def search_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return `doc_id, phrase_id, start, n_terms, distance` for each match in a materialized index.

    Each occurrence of a phrase's rarest word anchors `start` and the other words' expected positions.
    The phrase matches if every word occurs within `slop` of its expected position. `distance` is the
    maximum displacement: 0 for an exact phrase match, positive for a proximity match.
    """
    terms = _rank_terms_by_rarity(index, phrases)
    rarest = terms.filter(col("rarity") == 1).select("term", "phrase_id", "offset")
    anchors = (
        LookupTable(rarest, "term")
        .join(index)
        .select("doc_id", "phrase_id", (col("position") - col("offset")).alias("start"))
    )
    second_rarest = terms.filter(col("rarity") == least(lit(2), "length"))
    candidates = materialize(_intersect_postings(anchors, second_rarest, index, slop))
    candidate_docs = LookupTable(candidates.select("doc_id").distinct(), "doc_id")
    return _intersect_postings(
        candidates, terms, candidate_docs.join(index, "left_semi"), slop
    )


def measure_contamination(
    index: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 2
) -> DataFrame:
    """Measure overlap with a benchmark (`item_id, text`) for each document in a materialized index.

    `n_hit` counts the words covered by exact matches, and `contaminated` is true if there are any.
    `item_ids` lists the items with an exact match and `near_item_ids` those with only proximity
    matches. Duplicate documents and items do not affect the result. Items with a null id count
    towards hits but are not listed. If the benchmark is empty, no document is contaminated.
    """
    phrases = materialize(extract_benchmark_phrases(benchmark, window))
    matches = materialize(search_phrases(index, phrases, slop))
    is_exact = col("distance") == 0

    matched_positions = sequence("start", col("start") + col("n_terms") - 1)
    hit_counts = (
        matches.filter(is_exact)
        .select("doc_id", explode(matched_positions).alias("position"))
        .groupBy("doc_id")
        .agg(count_distinct("position").alias("n_hit"))
    )
    closest_matches = matches.groupBy("doc_id", "phrase_id").agg(
        F.min("distance").alias("distance")
    )
    matched_items = (
        LookupTable(phrases.select("phrase_id", "item_id"), "phrase_id", is_stored=True)
        .join(closest_matches)
        .groupBy("doc_id")
        .agg(
            collect_set(when(is_exact, col("item_id"))).alias("exact"),
            collect_set("item_id").alias("any"),
        )
    )
    last_positions = index.groupBy("doc_id").agg(F.max("position").alias("last"))

    def sort_ids_or_empty(ids: Column) -> Column:
        return sort_array(coalesce(ids, array()))

    return (
        last_positions.join(hit_counts, "doc_id", "left")
        .join(matched_items, "doc_id", "left")
        .select(
            "doc_id",
            coalesce(col("last") + 1, lit(0)).cast("long").alias("n_words"),
            coalesce("n_hit", lit(0)).alias("n_hit"),
            sort_ids_or_empty(col("exact")).alias("item_ids"),
            sort_ids_or_empty(array_except("any", "exact")).alias("near_item_ids"),
            col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that match a benchmark phrase within `slop` and return the rest unchanged.

    Rows with a null id are keyed by their text. Rows that share an id are kept or dropped together.
    """
    key_col = unique_column_name("_key", docs)
    keyed_docs = docs.withColumn(key_col, row_key(id_col, text_col))
    phrases = materialize(extract_benchmark_phrases(benchmark, window))
    # This index is only searched once, so restrict it to the benchmark's terms.
    terms = LookupTable(
        phrases.select(explode("terms").alias("term")).distinct(), "term"
    )
    matches = search_phrases(
        materialize(terms.join(_explode_postings(keyed_docs, key_col, text_col))),
        phrases,
        slop,
    )
    contaminated_keys = LookupTable(
        matches.select(col("doc_id").alias(key_col)).distinct(), key_col
    )
    return contaminated_keys.join(keyed_docs, "left_anti").drop(key_col)
