"""Tests for secret patterns, randomness checks and redaction. All credentials are synthetic."""

import random

import numpy as np
from pyspark.sql.functions import col

from assaynet.llm import queries, randomness, secret_scan
from assaynet.llm.randomness import ALPHABETS
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_rows_by_key,
    read_column_by_key,
    with_conflicting_columns,
)


def generate_random_token(seed: int, encoding: str, length: int) -> str:
    return "".join(random.Random(seed).choices(ALPHABETS[encoding], k=length))


def identifier(seed: int) -> str:
    return "".join(word.capitalize() for word in generate_text(seed, 9).split())[:22]


def collect_secrets(df) -> dict:
    return {
        i: [tuple(s.values()) for s in row["secrets"]]
        for i, row in collect_rows_by_key(df).items()
    }


def test_pattern_findings_match_brute_force_with_code_point_offsets(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f'😀é PassWord": "hunter22" and API_KEY={generate_random_token(1, "hex", 40)} 😀 apikey :x.y-z=12',
        "token=token = abcdefgh secret=short ſecret=abcdefgh",
        f"AKIA{'A' * 15} AKIAAKIA{'B' * 12} xAKIA{'9' * 30}y {'a' * 23} {'b' * 24}",
        "é ".join(generate_random_token(seed, "hex", 24) for seed in range(2000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "secrets", "band"
    )
    for doc_id, secrets in collect_secrets(secret_scan.with_secrets(docs)).items():
        assert [
            s for s in secrets if s[0] != "random"
        ] == brute_force.find_secrets_by_pattern(texts[doc_id])


def test_p_values_are_uniform_for_random_tokens_and_low_for_patterned_tokens(spark):
    patterned_tokens = {
        "symbols": "a1a1aa11a1a11a1aa1a1a11a",
        "classes": "qwertyuiopasdfghjklzxcvbnM",
        "runs": "0f1e2d3c4b5a69780f1e2d3c",
        "serial": "0123456789abcdeffedcba9876543210",
    }
    tokens = [
        *patterned_tokens.values(),
        *(generate_random_token(s, name, 40) for name in ALPHABETS for s in range(100)),
    ]
    token_col = col("text")
    tests_col = randomness.run_randomness_tests(
        token_col, randomness.detect_encoding(token_col)
    )
    df = documents(spark, enumerate(tokens)).withColumn("tests", tests_col)
    result = collect_rows_by_key(
        df.withColumn("p", randomness.overall_p_value(col("tests")))
    )
    for doc_id, test_name in enumerate(patterned_tokens):
        assert result.pop(doc_id)["tests"][test_name] < 1e-4
    p_values = np.array([row["p"] for row in result.values()])
    assert (p_values < 0.01).mean() < 0.03 and 0.4 < (p_values > 0.5).mean() < 0.65


def test_flags_unlabelled_keys_as_random_but_not_identifiers(spark):
    keys = [
        generate_random_token(seed, encoding, 40)
        for encoding in ("base62", "base64", "upper_hex")
        for seed in range(60)
    ]
    identifiers = [
        "internationalisations",
        "src/main/resources/application",
        "1" * 30,
        "ab" * 20 + "Z9",
    ]
    docs = documents(
        spark, enumerate(f"see {token} there" for token in [*identifiers, *keys])
    )
    result = collect_secrets(secret_scan.with_secrets(docs))
    assert not any(
        kind == "random" for i in range(len(identifiers)) for kind, *_ in result[i]
    )
    assert sum(
        ("random", 4, 44) in secrets for secrets in result.values()
    ) >= 0.98 * len(keys)


def test_band_dominated_by_identifiers_gets_stricter_cut_off(spark):
    short_keys, long_keys = (
        [generate_random_token(seed, "base62", length) for seed in range(100)]
        for length in (22, 60)
    )
    docs = documents(
        spark, enumerate([*short_keys, *long_keys, *map(identifier, range(3000))])
    )
    bands = secret_scan.estimate_cut_offs(docs)
    cut_offs = {
        band: row["cut_off"] for band, row in collect_rows_by_key(bands, "band").items()
    }
    assert cut_offs["base62/8"] > cut_offs["base62/11"]
    flagged_ids = [
        i
        for i, secrets in collect_secrets(
            secret_scan.with_secrets(docs, bands=bands)
        ).items()
        if secrets
    ]
    assert sum(i < 200 for i in flagged_ids) >= 190 and len(flagged_ids) <= 260


def test_detects_every_occurrence_of_duplicate_key_without_affecting_other_keys(spark):
    keys = [generate_random_token(seed, "base62", 40) for seed in range(100)]
    unique_df = documents(spark, enumerate(keys))
    token_col = col("text")
    encoding = randomness.detect_encoding(token_col)
    p_value = randomness.overall_p_value(
        randomness.run_randomness_tests(token_col, encoding)
    )
    _, key = min(
        unique_df.filter((encoding == "base62") & p_value.between(0.2, 0.4)).collect()
    )
    texts = [
        *keys,
        *(f"{key} in copy {number}" for number in range(1000)),
        f"{key} " * 50,
    ]
    duplicated_df = documents(spark, enumerate(texts))

    before, after = (
        collect_secrets(secret_scan.with_secrets(docs))
        for docs in (unique_df, duplicated_df)
    )
    assert all(after[i] == [("random", 0, 40)] for i in range(100, 1100))
    assert len(after[1100]) == 50 and {i: after[i] for i in before} == before
    bands = [
        collect_rows_by_key(secret_scan.estimate_cut_offs(docs), "band")
        for docs in (unique_df, duplicated_df)
    ]
    assert bands[0] == bands[1]
    assert not any(
        key in row.text for row in secret_scan.redact(duplicated_df).collect()
    )


def test_redaction_merges_overlapping_findings_and_preserves_other_text(spark):
    texts = [
        f"é😀 token={generate_random_token(1, 'hex', 40)}\n{generate_random_token(2, 'hex', 30)}",
        "plain",
        "plain",
        "",
        None,
    ]
    docs = documents(spark, [(None, text) for text in texts])
    redacted = [row.text for row in secret_scan.redact(docs).collect()]
    assert sorted(redacted, key=str) == sorted(
        ["é😀 [SECRET]\n[SECRET]", *texts[1:]], key=str
    )
    assert secret_scan.redact(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, lab_tables):
    result = collect_rows_by_key(queries.secret_spans(spark, lab_tables))
    assert any(row["n_assign"] for row in result.values())
    for doc_id, text in read_column_by_key(lab_tables, "documents").items():
        row, secrets = result.pop(doc_id), brute_force.find_secrets_by_pattern(text)
        expected_spans = [":".join(map(str, secret)) for secret in secrets]
        assert row["base_sha256"] == brute_force.sha256(",".join(expected_spans))
        assert set(expected_spans) <= set(row["spans"].split(","))
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(secret[0] == kind for secret in secrets)
    assert not result
