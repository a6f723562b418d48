"""Tests for secret detection and redaction. All credentials, names and addresses are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.support import (
    to_sorted_tuples,
    documents,
    make_edge_case_documents,
    load_sample_documents,
)
from tests.support import get_executed_plan

# Fake credentials for testing only.
FAKE_ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET_KEY = "madeUp/For+TheTests0123456789NotARealKey"
FAKE_HEX_TOKEN = "0123456789abcdef" * 2


def find_reference_strong_spans(text):
    """Find strong secret spans naively: match greedily, then filter by minimum length."""
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(assign_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24),
    ]
    return sorted(((kind, *m.span()) for kind, m in matches), key=lambda span: span[1])


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        (f"see {FAKE_SECRET_KEY}", []),
        ("user=ann at db.example.test, host: db.example.test or 10.0.0.1", []),
        (f"https://example.test/{FAKE_SECRET_KEY}", []),
        (f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}", ["access", "opaque"]),
        (f"{FAKE_SECRET_KEY}\n{FAKE_ACCESS_KEY_ID}", ["opaque", "access"]),
        (f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET_KEY}", ["access"]),
        (f"{FAKE_ACCESS_KEY_ID}{' ' * 200}{FAKE_SECRET_KEY}", ["access", "opaque"]),
        (f"{FAKE_ACCESS_KEY_ID}{' ' * 201}{FAKE_SECRET_KEY}", ["access"]),
        ("host=db.example.test\nuser=ann\npwd=rose", ["host", "account", "passphrase"]),
        ("[test]\nuser=ann\n[live]\npwd=rose", []),
        ("pwd=rose pin=1234", []),
        ("postgres://ann:rose@db.example.test/shop", ["userinfo", "url"]),
        (f'10.0.0.1:22 token = "{FAKE_HEX_TOKEN}"', ["address", "assign", "hex"]),
        ("token=short, AKIA123 and ſecret=abcdefgh", []),
    ],
)
def test_weak_matches_require_nearby_complementary_match_in_scope(text, kinds):
    assert [span.kind for span in find_secrets(text)] == kinds


def test_linking_is_transitive_across_adjacent_matches_in_scope():
    # A fake credentials file section.
    prefix = f"[default]\naws_access_key_id={FAKE_ACCESS_KEY_ID}\naws_session_token={FAKE_SECRET_KEY * 15}"
    key_line = f"aws_secret_access_key={FAKE_SECRET_KEY}"
    text = f"{prefix}\n{key_line}"
    assert find_secrets(text)[-1] == (
        "opaque",
        len(text) - len(FAKE_SECRET_KEY),
        len(text),
        True,
    )
    for separator in ("\n\n", "\n[other]\n", " " * 201):
        assert find_secrets(prefix + separator + key_line) == find_secrets(prefix)


@pytest.mark.parametrize(
    ("user", "repeats"), [("ann", 20), ("ann", 5000), ("ann" * 30, 1)]
)
def test_redacts_url_credentials_of_any_length(spark, user, repeats):
    # The username and token are fake.
    text = f"see https://{user}:{'madeUp7' * repeats}@example.test now"
    assert [span.kind for span in find_secrets(text)] == ["userinfo", "url"]
    assert (
        redact_secrets(documents(spark, [(1, text)])).head()["text"]
        == "see [REDACTED] now"
    )


def test_links_many_matches_without_enumerating_pairs():
    assert len(find_secrets("user=ann pwd=rose " * 20_000)) == 40_000


def test_query_matches_reference_strong_spans(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["TOKEN", "api_key", "Passwd", "=", " : ", '"', "abc", "🙂", " ", "\n"]
    fragments += ["AKIA", "0A1B2C3D", "0123456789ab", "toKen", "user=", "pwd="]
    docs = [(100 + n, "".join(rng.choices(fragments, k=40))) for n in range(1500)]
    docs += make_edge_case_documents() + load_sample_documents()
    documents(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")

    expected = []
    for doc_id, text in docs:
        spans = find_reference_strong_spans(text or "")
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        serialized_strong, serialized_all = (
            ",".join("{}:{}:{}".format(*span) for span in span_list)
            for span_list in (spans, find_secrets(text or ""))
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_strong.encode()).hexdigest(),
                serialized_all,
            )
        )
    assert all(any(row[count_index] for row in expected) for count_index in (1, 2, 3))
    result_df = queries.secret_spans(spark, str(tmp_path))
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)
    assert get_executed_plan(result_df).count("secret_spans(") == 1


def test_redacts_secrets_and_leaves_other_rows_unchanged(spark):
    raw_text = (
        f'é token = "{FAKE_HEX_TOKEN}" and {FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}.'
    )
    redacted_text = 'é [REDACTED]" and [REDACTED] [REDACTED].'
    docs_df = documents(
        spark, [(99, raw_text), *make_edge_case_documents()]
    ).withColumn("n_chars", lit(-1))
    redacted_df = redact_secrets(docs_df, length_column="n_chars")
    expected = [
        (99, redacted_text, len(redacted_text)),
        *((*row, -1) for row in make_edge_case_documents()),
    ]
    assert redacted_df.columns == docs_df.columns
    assert to_sorted_tuples(
        redacted_df, "doc_id", "text", "n_chars"
    ) == to_sorted_tuples(expected)
    assert scan_secrets(redacted_df).where("size(secrets) > 0").isEmpty()
