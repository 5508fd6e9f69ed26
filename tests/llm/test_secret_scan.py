"""Tests for assignment-aware secret scanning. All credentials in this file are fake."""

import time

import pytest
from pyspark.sql.functions import col

from cellarbook.llm.assignments import parse_assignments
from cellarbook.llm.secret_scan import mask_secrets, scan_secrets
from tests.llm.corpora import make_documents_df

LITERALS = {
    'DB_PASS = "k8!vq Zr2"': [("DB_PASS", "k8!vq Zr2")],
    '{"clientSecret": "Qm4xTr88", "user": "Qm4xTr89"}': [("clientSecret", "Qm4xTr88")],
    "db:\n  pwd: x7Lp0qRs\n  port: 54321234": [("pwd", "x7Lp0qRs")],
    "export API_KEY=Zm9vYmFy+/9== # rotate": [("API_KEY", "Zm9vYmFy+/9==")],
    "signing_key: bytes = b'Uv7\\'wXy12'": [("signing_key", "Uv7\\'wXy12")],
    "env['AUTH_TOKEN'] = `tK92mmQp`": [("AUTH_TOKEN", "tK92mmQp")],
    "['passphrase' => 'blue Horse 42']": [("passphrase", "blue Horse 42")],
    "<password>Hh7kk2Lm</password>": [("password", "Hh7kk2Lm")],
    'dsn = "Server=db;Pwd=Nn3vB7xq;Timeout=30"': [("Pwd", "Nn3vB7xq")],
    'private_key = """Ab12\nCd34"""': [("private_key", "Ab12\nCd34")],
    'a := "Rt55yHn1"\nb = a\nconnect(password=b)': [("password", "Rt55yHn1")],
    'head = "sk_"\ntail = "9Qz"\napiKey = head + tail + "71"': [
        ("apiKey", part) for part in ("sk_", "9Qz", "71")
    ],
    'X=Wq81LmNo\nauthorization: "${X}"': [("authorization", "Wq81LmNo")],
    's = "Ab1"\ns += "Cd2e"\nsecret = s': [("secret", "Ab1"), ("secret", "Cd2e")],
    'v = "Old1Val2"\nv = "New3Val4"\ntoken = v': [("token", "New3Val4")],
    "backup --verbose --password Jd83nVx1 --user Jd83nVx2": [
        ("--password", "Jd83nVx1")
    ],
    'DATABASE_URL = "postgres://app:Zx81%21kL@db.test:5432/shop"': [
        ("url password", "Zx81%21kL")
    ],
    'p = "Lk29sQwe"\nbroker = f"amqp://app:{p}@queue.test"': [
        ("url password", "Lk29sQwe")
    ],
    "env:\n- name: DB_PASSWORD\n  value: Ty64pBn0\n- name: REGION\n  value: Ty64pBn1": [
        ("DB_PASSWORD", "Ty64pBn0")
    ],
    '<add key="Billing-Service2-Secret" value="Gf57hJk3"/>': [
        ("Billing-Service2-Secret", "Gf57hJk3")
    ],
    "<name>store.access.key</name>\n<value>Vb45nMq7</value>": [
        ("store.access.key", "Vb45nMq7")
    ],
    "login --password --Verbose12 --password-file Secrets1.txt": [],
    "https://shop.test:8443/people/Ann12@home ftp://user:password@files.test": [],
    'password_file = "/etc/App1/pw"': [],
    'if password == "Cmp4Only": pass': [],
    "password = read_input(2)\ntoken = other_variable\npwd = $UNSET_1": [],
    'api_key = "<your key 1>"\npwd = "xxxxxxxx"\npwd = "Ab1"': [],
    "Your password: please choose a long one.": [],
}


def test_detects_literals_assigned_to_sensitive_names(spark):
    result = (
        scan_secrets(make_documents_df(spark, LITERALS)).orderBy("doc_id").collect()
    )
    actual = {
        text: [
            (finding.name, text[finding.start : finding.end])
            for finding in row.findings
            if finding.kind == "literal"
        ]
        for text, row in zip(LITERALS, result)
    }
    assert actual == LITERALS


def test_findings_report_full_match_span_and_secret_offset(spark):
    findings = (
        scan_secrets(make_documents_df(spark, [f'é Token = "{"0a" * 12}"']))
        .first()
        .findings
    )
    assert [tuple(finding[:4]) for finding in findings] == [
        ("assign", 2, 35, 11),
        ("hex", 11, 35, 11),
        ("literal", 11, 35, 11),
    ]


def test_overlapping_findings_are_masked_once(spark):
    expected = {
        f'é token = "{"0a" * 20}" end': 'é token = "[SECRET]" end',
        "plain": "plain",
        "": "",
        None: None,
    }
    assert (
        dict(
            make_documents_df(spark, expected)
            .select("text", mask_secrets(col("text")))
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "unit",
    [
        "a=",
        "a:",
        'a="',
        "a",
        "a = a + a\n",
        'a="b=" + ',
        "a: b ",
        "<a>",
        "a=b + ",
        "--a ",
        "://a:",
        "key=a value=b ",
    ],
)
def test_parses_adversarial_input_in_linear_time(unit):
    def measure_parse_time(repetitions: int) -> float:
        start_time = time.process_time()
        parse_assignments(unit * repetitions)
        return time.process_time() - start_time

    assert measure_parse_time(40_000) < 30 * measure_parse_time(4_000) + 0.2
