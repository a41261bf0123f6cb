"""Fuzz tests comparing the strict parsers with Python's on randomly mutated synthetic input."""

import csv
import io
import json
import random

from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, collect_tuples
from tripyard.functions import json_values as J
from tripyard.functions.geometry import parse_wkt
from tripyard.functions.text import parse_csv_line, path_name, snake_case
from tripyard.operators.json_walk import KEYS, explode_leaves
from tripyard.sources.json_text import as_variant, list_objects, sole_object

KEY_CHOICES = ["a", "aB", "A", "x-Y9Z", "", "é", "İ", "😀", "a.b", '"', "ß_Σ", "\n"]
SCALARS = [None, True, 0, -7, 2**63 - 1, 1.5, -2.5e-7, "", "a,]", '"\\', "é😀"]


def random_json(rng: random.Random, depth: int):
    kind = rng.randrange(4 if depth else 1)
    size = rng.choice([0, 1, 1, 2, 3])
    if kind == 0:
        return rng.choice(SCALARS)
    if kind == 1:
        return [random_json(rng, depth - 1) for _ in range(size)]
    return {rng.choice(KEY_CHOICES): random_json(rng, depth - 1) for _ in range(size)}


def mutate_text(rng: random.Random, text: str, alphabet: str) -> str:
    """Return the text with at most one character inserted, deleted or replaced."""
    index = rng.randint(0, len(text))
    return text[:index] + rng.choice(["", *alphabet]) + text[index + rng.randrange(2) :]


def evaluate(spark, texts, expression) -> list[tuple]:
    return collect_tuples(
        create_df(spark, [(text,) for text in texts], "text string").select(
            "*", expression
        )
    )


def test_json_parser_matches_python_json(spark):
    rng = random.Random(1)
    texts = [
        mutate_text(rng, json.dumps(random_json(rng, 3)), "[]{}\",:'\\ \t/x")
        for _ in range(3000)
    ]
    texts = [f'{{"a": {text}}}' for text in texts]
    for text, parsed in evaluate(
        spark, texts, F.to_json(as_variant(sole_object("text")))
    ):
        try:
            expected = json.loads(text)
        except ValueError:
            assert parsed is None, text
        else:
            # Lone surrogates cannot be encoded as UTF-8; Spark and Python replace them the same way.
            expected_utf8 = json.dumps(expected, ensure_ascii=False).encode(
                errors="replace"
            )
            assert json.loads(parsed) == json.loads(expected_utf8), text


def test_list_objects_extracts_raw_json_of_each_object(spark):
    nested_json = '{"a":' + "[" * 50_000 + '"]"' + "]" * 50_000 + "}"
    expected = {
        " [ ] ": [],
        '[1, {"n": 1e400 } ,[{}],{}]\n': ['{"n": 1e400 }', "{}"],
        f"[{nested_json}]": [nested_json],
    }
    invalid_texts = [
        "",
        "{}",
        "[,]",
        "[{},]",
        "[{} {}]",
        "[{}]]",
        "[NaN]",
        "[01]",
        f"[{nested_json[:-2]}}}]",
    ]
    actual = evaluate(
        spark, [*expected, *invalid_texts], list_objects("text")["source"]
    )
    assert dict(actual) == expected | dict.fromkeys(invalid_texts)


def test_explode_leaves_returns_every_leaf_at_any_depth(spark):
    def iter_leaves(value, keys):
        if isinstance(value, dict | list) and value:
            children = (
                value.items() if isinstance(value, dict) else ((None, v) for v in value)
            )
            for key, child in children:
                yield from iter_leaves(child, [*keys, key])
        else:
            yield keys, value

    rng = random.Random(2)
    values = [random_json(rng, 12) for _ in range(200)]
    documents_df = create_df(
        spark, enumerate(map(json.dumps, values)), "n int, text string"
    )
    parsed_df = documents_df.select("n", F.parse_json("text").alias("v"))
    rows = collect_tuples(explode_leaves(parsed_df, "v", {"keys": KEYS}, F.to_json))
    expected = [
        (n, *leaf) for n, value in enumerate(values) for leaf in iter_leaves(value, [])
    ]
    assert max(len(keys) for _, keys, _ in expected) == 12
    assert_same_rows([(n, keys, json.loads(leaf)) for n, keys, leaf in rows], expected)


def test_equal_numbers_normalize_to_same_string(spark):
    groups = [
        ["100", "1e2", "100.00"],
        ["120000000", "1.2e8"],
        ["0.00001", "1e-5"],
        ["0", "-0e0"],
    ]
    groups += [
        ["9007199254740993"],
        ["9007199254740992", "9007199254740992.0"],
        ['"1e2"'],
    ]
    normalize_expr = J.normalize_numbers(
        F.to_json(F.parse_json(F.format_string("[%s]", "text")))
    )
    normalized = dict(
        evaluate(spark, [text for group in groups for text in group], normalize_expr)
    )
    assert all(len({normalized[text] for text in group}) == 1 for group in groups)
    assert len(set(normalized.values())) == len(groups)


def test_snake_case_expression_matches_python_path_name(spark):
    texts = [first + second for first in KEY_CHOICES for second in KEY_CHOICES]
    assert evaluate(spark, texts, snake_case("text")) == [
        (t, path_name([t])) for t in texts
    ]
    assert (
        path_name(["dryMass", "press-kit", "HTTP2Id"])
        == "dry_mass__press_kit__http2_id"
    )


def test_csv_parser_matches_python_csv_on_accepted_lines(spark):
    rng = random.Random(3)

    def generate_csv_line() -> str:
        fields = rng.choices(["", "a", " b ", '"', '""', ",", "\\", 'é,"x"'], k=3)
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    valid_lines = [generate_csv_line() for _ in range(500)]
    texts = valid_lines + [mutate_text(rng, text, '",x') for text in valid_lines]
    for text, fields in evaluate(spark, texts, parse_csv_line("text")):
        if fields is None:
            assert text not in valid_lines
        else:
            assert fields == [
                field or None for field in next(csv.reader([text], strict=True))
            ]


def test_wkt_parser_validates_parenthesis_nesting(spark):
    def parse_in_python(wkt: str):
        try:
            body = wkt.removeprefix("MULTIPOLYGON").replace("1 2", "0")
            polygons = json.loads(body.translate(str.maketrans("()", "[]")))
            rings = [ring for polygon in polygons for ring in polygon]
            is_valid = (
                polygons and all(polygons) and all(set(ring) == {0} for ring in rings)
            )
        except (ValueError, TypeError):
            return None
        return (
            [[[[1.0, 2.0]] * len(ring) for ring in p] for p in polygons]
            if is_valid
            else None
        )

    rng = random.Random(4)
    bodies = (mutate_text(rng, "(((p,p),(p)),((p,p,p)))", "(), p") for _ in range(500))
    texts = ["MULTIPOLYGON" + body.replace("p", " 1 2 ") for body in bodies]
    parsed = evaluate(spark, texts, parse_wkt("text")["coordinates"])
    assert parsed == [(text, parse_in_python(text)) for text in texts]
