"""Fuzz tests comparing the parsers with Python's standard library on malformed synthetic input."""

import csv
import json
import random
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

from millrace.frames import create_local_df
from millrace.functions.text import split_csv_line
from millrace.operators import telemetry
from millrace.sources.tables import read_table
from millrace.streaming.messages import read_messages
from tests.support import plain_telemetry
from tests.support.odd_tables import EDGE_CASE_TIMESTAMP
from tests.support.tables import assert_same_rows, collect_dicts, collect_tuples

MUTATION_TOKENS = [
    "",
    "{",
    "}",
    "[",
    "]",
    ",",
    ":",
    '"',
    " ",
    "\n",
    "\\",
    "-",
    ".",
    "e",
    "null",
    "[]",
    "{}",
]


def generate_mutations(text, count):
    rng = random.Random(text)
    for _ in range(count):
        mutated = text
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:pos]
                + rng.choice(MUTATION_TOKENS)
                + mutated[pos + rng.choice([0, 1, 4]) :]
            )
        yield mutated


def append_fuzz_suffixes(text):
    """Return copies of the text ending in each short token sequence that could escape a JSON wrapper."""
    tokens = ["]", "}", ",", '"x":[', '"closed":true', '"items":[', "1", "{}"]
    return [
        text + "".join(suffix)
        for n in range(1, 5)
        for suffix in product(tokens, repeat=n)
    ]


def write_table(data_dir, name, columns, texts):
    rows = [
        dict(zip(columns, (i, EDGE_CASE_TIMESTAMP, text), strict=True))
        for i, text in enumerate(texts)
    ]
    pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")


def test_split_csv_line_matches_csv_reader(spark):
    rng = random.Random(1)
    lines = {"".join(rng.choices('",a é', k=rng.randint(1, 9))) for _ in range(5000)}
    df = create_local_df(spark, [(line,) for line in lines], "line string")
    fields_by_line = dict(collect_tuples(df.select("line", split_csv_line("line"))))
    assert fields_by_line == {line: next(csv.reader([line])) for line in lines}


def test_message_parsing_matches_reference(spark, tmp_path):
    body = '{"velocity": 12.5, "spi": true, "extra": [1, {"a": "b"}], "last_contact": 1700}'
    bodies = [
        *generate_mutations(body, 8000),
        *(body[:end] for end in range(len(body))),
    ]
    bodies += append_fuzz_suffixes(body)
    write_table(
        tmp_path, "state_messages", ["message_id", "publish_time", "body"], bodies
    )
    parsed_df = read_messages(
        read_table(spark, tmp_path, "state_messages"), telemetry.LIVE_SCHEMA
    )
    assert_same_rows(
        collect_dicts(parsed_df), plain_telemetry.parse_queued_messages(tmp_path)[0]
    )


def test_payload_parsing_matches_reference(spark, tmp_path):
    suffixes = generate_mutations(
        '17,"18.5",1.5,"2",3,true,4],[]],"time":{"s":[1]}}', 8000
    )
    payloads = ['{"states":[["a","b","c",' + suffix for suffix in suffixes]
    payloads += [payloads[0][:end] for end in range(len(payloads[0]))]
    payloads += append_fuzz_suffixes('{"states":[["a"]]}')
    payloads += [
        json.dumps({"states": [["a"], text]})
        for text in generate_mutations('["b",1]', 500)
    ]
    write_table(tmp_path, "state_polls", ["poll_id", "query_time", "payload"], payloads)
    states_df = telemetry.explode_states(read_table(spark, tmp_path, "state_polls"))
    normalized_df = telemetry.normalize_batch(states_df)
    assert_same_rows(
        collect_dicts(normalized_df), plain_telemetry.expected_batch_states(tmp_path)
    )
