"""Test decoding of JSON quote documents. The malformed and adversarial documents are synthetic."""

import json
import random

from tests.support import INF, NAN, assert_rows_equal, create_df
from troylake.operators.documents import decode_quotes, explode_fields, mark_malformed


def make_payloads_df(spark, documents):
    encoded = [text.encode() if isinstance(text, str) else text for text in documents]
    return create_df(spark, "id int, payload binary", enumerate(encoded))


def is_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_decodes_only_top_level_fields_case_sensitively(spark):
    cases = {
        ' {"currency": " EUR", "price": 2e3, "updatedAt": "x"}\r\n': (
            2000.0,
            " EUR",
            "x",
        ),
        '{"Price": 1, "previous": {"price": 2, "price": 3}}': (None, None, None),
        '{"price": 1, "price": " 2.5 "}': (2.5, None, None),
        '{"price": 1, "price": null}': (None, None, None),
        '{"price": "NaN", "currency": 840, "updatedAt": true}': (NAN, "840", "true"),
        '{"price": {"amount": 1}, "currency": "E\\u00a3"}': (None, "E£", None),
        '{"price": "1,234.50", "currency": ["a", 1]}': (None, '["a",1]', None),
        '{"pr\\u0069ce": 1e400, "corrupt": "no", "_seal": "x"}': (INF, None, None),
        '{"price": -1e400}': (-INF, None, None),
        '{"price": "\\"Infinity\\""}': (None, None, None),
    }
    decoded_df = decode_quotes(make_payloads_df(spark, cases), "payload").drop(
        "payload"
    )
    assert_rows_equal(
        decoded_df,
        [(doc_id, False, *fields) for doc_id, fields in enumerate(cases.values())],
    )


def test_anything_but_a_single_valid_json_object_is_malformed(spark):
    documents = [
        None,
        b'{"currency": "\xff"}',
        "",
        "null",
        "[{}]",
        '""',
        "\ufeff{}",
        "{} {}",
        "{},{}",
        '{"price": 1,}',
    ]
    documents += ['{"price": NaN}', '{"price": 01}', "{'price': 1}", '{"a": "\t"}']
    documents += ['{}],"items":[{},{"price": 1}', "{}]}"]
    decoded_df = decode_quotes(make_payloads_df(spark, documents), "payload").drop(
        "payload"
    )
    assert_rows_equal(
        decoded_df,
        [(doc_id, True, None, None, None) for doc_id in range(len(documents))],
    )


def test_malformed_flag_matches_strict_parser_on_fuzzed_documents(spark):
    rng, documents = random.Random(0), []
    for _ in range(5000):
        text = '{"price": -1.5e2, "currency": "a\\"b\\\\", "tags": [true, null, {"x": "\\u00e9"}], "updatedAt": ""}'
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *"{}[]\",:\\' \n0e.-x/"])
                + text[pos + rng.choice([0, 1, 1, 5]) :]
            )
        documents.append(text)
    payloads_df = make_payloads_df(spark, documents)
    expected = [
        (doc_id, not is_json_object(text)) for doc_id, text in enumerate(documents)
    ]

    assert_rows_equal(
        decode_quotes(payloads_df, "payload").select("id", "malformed"), expected
    )
    assert_rows_equal(
        mark_malformed(payloads_df, "payload").select("id", "malformed"), expected
    )
    valid_ids = [(doc_id,) for doc_id, malformed in expected if not malformed]
    assert_rows_equal(
        explode_fields(payloads_df, "payload").select("id").distinct(), valid_ids
    )


def test_explode_fields_returns_names_and_json_types(spark):
    documents = [
        '{"a": 1, "b": "1", "a": [], "": null, "\'": {"c": 1}, "\\u0064": false}',
        "{}",
        "[]",
    ]
    documents.append(json.dumps({"note": '\\"' * 100_000}))
    fields_df = explode_fields(make_payloads_df(spark, documents), "payload").select(
        "id", "field_name", "json_type"
    )
    first_doc_fields = [
        (0, "a", "array"),
        (0, "b", "string"),
        (0, "", "null"),
        (0, "'", "object"),
        (0, "d", "boolean"),
    ]
    assert_rows_equal(
        fields_df, [*first_doc_fields, (1, None, None), (3, "note", "string")]
    )
