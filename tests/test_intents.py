"""Intent documents: flatten, explode, localize and write back, checked
against a plain-Python reading of the same JSON bodies."""

from __future__ import annotations

import json

import pytest
from table_checks import assert_same_rows, data_dir, spark_rows

from kiln.operators import nested
from kiln.plans import intents as jobs
from kiln.sources import intents


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def brute_flatten(rows):
    out = []
    for doc_id, body in rows:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        items = doc.get("intents") if isinstance(doc, dict) else None
        if not isinstance(items, list):
            continue
        for pos, e in enumerate(items):
            e = e if isinstance(e, dict) else {}
            tag = e.get("tag") if isinstance(e.get("tag"), str) else None
            arrays = []
            for f in ("patterns", "responses"):
                a = e.get(f)
                arrays.append([_text(x) for x in a] if isinstance(a, list) else None)
            out.append((doc_id, pos, tag, arrays[0], arrays[1]))
    return out


# Made-up documents for the test: invalid JSON, a numeric tag, null and empty
# arrays, non-string elements, escaped Korean text, extra fields.
EDGE_DOCS = [
    (1, '{"intents": [{"tag": "greet", "patterns": ["Hi", "Hi", " pad "], "responses": ["Hello"]}], "version": 2}'),
    (2, '{"intents": [{"tag": 7, "patterns": null, "responses": []}, {"patterns": ["\\uc548\\ub155", 5, null]}]}'),
    (3, '{"intents": [ {"tag": "cut'),
    (4, '{"intents": "none"}'),
    (5, '[1, 2]'),
]


def _docs(spark, rows):
    df = spark.createDataFrame(
        [(i, f"chatbot/en/{i}.json", None, b) for i, b in rows], "doc_id bigint, path string, modified timestamp_ntz, body string"
    )
    return intents.parse_documents(df)


def test_flatten_edge_cases(spark):
    valid, invalid = _docs(spark, EDGE_DOCS)
    got = spark_rows(intents.flatten_intents(valid))
    expected = brute_flatten(EDGE_DOCS)
    assert_same_rows(got, expected)
    assert [r.doc_id for r in invalid.collect()] == [3]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flatten_matches_python(spark, folder):
    root = data_dir(folder)
    files = spark.read.parquet(f"{root}/intent_files.parquet")
    expected = brute_flatten([(r.doc_id, r.body) for r in files.collect()])
    got = spark_rows(jobs.flatten_intents(spark, root))
    assert_same_rows(got, expected)


def test_explode_positions(spark):
    valid, _ = _docs(spark, EDGE_DOCS)
    rows = spark_rows(intents.explode_strings(intents.flatten_intents(valid)))
    expected = []
    for doc_id, pos, tag, pats, resps in brute_flatten(EDGE_DOCS):
        for field, arr in (("patterns", pats), ("responses", resps)):
            for i, t in enumerate(arr or []):
                expected.append((doc_id, pos, tag, field, i, t))
    assert_same_rows(rows, expected)


def brute_localize(flat, lookup):
    def tr(s):
        return lookup.get(s, s) if s is not None else None

    return [
        (d, p, tr(t), None if a is None else [tr(x) for x in a], None if b is None else [tr(x) for x in b])
        for d, p, t, a, b in flat
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_localize_matches_python(spark, folder):
    root = data_dir(folder)
    files = spark.read.parquet(f"{root}/intent_files.parquet")
    lookup = {r.source_text: r.target_text for r in spark.read.parquet(f"{root}/phrase_lookup.parquet").collect()}
    flat = brute_flatten([(r.doc_id, r.body) for r in files.collect()])
    got = spark_rows(jobs.localize_intents(spark, root))
    assert_same_rows(got, brute_localize(flat, lookup))


def test_localize_passes_unknown_strings(spark):
    valid, _ = _docs(spark, EDGE_DOCS)
    flat = intents.flatten_intents(valid)
    # A made-up lookup: one known phrase, one that matches nothing.
    lookup = spark.createDataFrame([("Hi", "안녕"), ("nothing", "x")], "source_text string, target_text string")
    got = {(r.doc_id, r.intent_pos): r for r in nested.localize(flat, lookup).collect()}
    assert got[(1, 0)].patterns == ["안녕", "안녕", " pad "]
    assert got[(2, 0)].patterns is None and got[(2, 0)].responses == []
    assert got[(2, 1)].patterns == ["안녕", "5", None]


def test_documents_round_trip(spark, odd):
    localized = {(r.doc_id, r.intent_pos): r for r in jobs.localize_intents(spark, odd).collect()}
    docs = jobs.write_intent_documents(spark, odd).collect()
    assert {d.doc_id for d in docs} == {k[0] for k in localized}
    for d in docs:
        parsed = json.loads(d.body)
        assert list(parsed) == ["intents"]
        for pos, item in enumerate(parsed["intents"]):
            row = localized[(d.doc_id, pos)]
            assert item == {"tag": row.tag, "patterns": row.patterns, "responses": row.responses}
        assert "\\u" not in d.body


def test_missing_phrases(spark):
    lookup = [("Hello there", "Hola"), ("hello  there", "Hola 2"), ("Bye", "Adios"), ("Äh", "x")]
    flat = [
        ("d1", "Bye", ["hello THERE", "hello THERE", " \t", None], ["new"]),
        ("d2", None, ["hello THERE"], None),
        ("d2", " bye\n", [], ["äh", ""]),
    ]
    found = nested.missing_phrases(
        spark.createDataFrame(flat, "doc_id string, tag string, patterns array<string>, responses array<string>"),
        spark.createDataFrame(lookup, "source_text string, target_text string"),
    )
    assert {tuple(r) for r in found.collect()} == {
        ("hello THERE", 3, 2, "Hola"), (" bye\n", 1, 1, "Adios"), ("new", 1, 1, None), ("äh", 1, 1, None)
    }
