"""Operators that look at one text at a time, against plain versions of their rules."""

import re
from base64 import b64encode
from hashlib import sha256

from cubewright.llm import byte_bpe, licences, personal_data, quality, secrets
from cubewright.llm.common import touching


def digest(spans):
    return sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def test_weak_kinds_need_a_checksum_or_context():
    kinds = lambda text: [s[0] for s in personal_data.find_personal_data(text)]
    assert kinds("IBAN GB82 WEST 1234 5698 7654 32") == ["iban"]  # the published example number
    assert kinds("IBAN GB83 WEST 1234 5698 7654 32") == []
    assert kinds("phone: (555) 010-9999") == ["national_phone"] and kinds("sum (555) 010-9999") == []


def test_account_numbers_end_where_their_country_says():
    """Published example numbers, with words and other numbers behind them."""
    numbers = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201"]
    for behind in ("BIC", "BANK", "", "BIC ABCDEFGH"):
        text = f" {behind} ".join(numbers) + f" {behind}"
        assert [s[3] for s in personal_data.find_personal_data(text) if s[0] == "iban"] == numbers


def test_novel_strings_are_told_from_names():
    random_key = "bearer q7Zp2xW9vK4mT8sR3nB6yL1d"  # made up for the test
    assert [s[0] for s in secrets.find_secrets(random_key)] == ["novel"]
    assert secrets.find_secrets("bearer authorization_header_value_1 and access_token") == []
    long_key = "bearer " + "".join(b64encode(sha256(bytes([i])).digest()[:30]).decode() for i in range(6))
    assert [s[1:3] for s in secrets.find_secrets(long_key)] == [(7, len(long_key))]


def random_text(seed, n):
    """Made-up key material."""
    return "".join(b64encode(sha256(f"{seed}-{i}".encode()).digest()[:30]).decode() for i in range(n // 40 + 1))[:n]


def test_every_part_of_a_key_is_found():
    """All keys are made up for the test."""
    found = lambda text: [text[s[1]:s[2]] for s in secrets.find_secrets(text)]
    lines = [random_text(i, 64) for i in range(25)] + ["kQ3v9A=="]
    block = "\n".join(["-----BEGIN RSA PRIVATE KEY-----", *lines, "-----END RSA PRIVATE KEY-----"])
    assert found(block) == lines
    parts = [random_text("a", 36), random_text("b", 400), random_text("c", 43)]
    assert found("Authorization: Bearer " + ".".join(parts)) == parts
    assert found("\n".join(lines[:5]) + "\nis the private key") == lines[:5]
    assert found(f"private_key={lines[0]}") == ["=" + lines[0]]


def test_links_paths_and_authors_are_no_secrets():
    """The key is made up for the test."""
    plain = ["/usr/share/doc/python3", "cell-2019-04-Tumor_growth_R2", "https://www.example.gov/government/publications/annual-report-2021/part-2",
             "https://example.org/en/Reference_Works2/Authentication_Basics"]
    for word in ("author", "Authority", "AUTHORITY", "tokenizer", "auth", "private key"):
        for string in plain:
            assert secrets.find_secrets(f"The {word} wrote {string} there") == [], (word, string)
    key = random_text("reset", 40).replace("/", "a")
    text = f"accessToken: see https://example.org/account/settings/reset-password/{key}/confirm"
    assert [text[s[1]:s[2]] for s in secrets.find_secrets(text)] == [key]


def test_masks_take_linear_time():
    """Invented spans, some of which overlap."""
    text = "0123456789" * 300_000
    spans = [{"value_start": i, "end": i + 5} for i in range(0, len(text), 10)] + [{"value_start": 2, "end": 7}]
    assert secrets.masked(text, spans) == "[secret][secret]789" + "[secret]56789" * 299_999


def test_a_key_beside_its_copy_is_found():
    """The key is made up for the test."""
    key = random_text("copy", 32)
    for gap in (5, 150, 190):
        text = f"credential={key} " + "and so on " * (gap // 10) + f"curl -H 'auth: {key}'"
        assert [text[s[1]:s[2]].strip("=") for s in secrets.find_secrets(text)] == [key, key]


def test_halved_documents_equal_encoding_at_once(spark, data_dir):
    coder, halved = byte_bpe.ByteBpe(byte_bpe.rank_file()), 0
    for row in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect():
        halved += len(row.text or "") > byte_bpe.PART
        assert coder.encode(row.text or "") == coder._base.encode_ordinary(row.text or "")
    assert halved > 300


def test_long_white_space_is_encoded_like_short():
    coder = byte_bpe.ByteBpe(byte_bpe.rank_file())
    for space in (" ", "\n", "\t "):
        for before, behind in (("", ""), ("x", "y"), ("", " 1"), ("x ", "")):
            text = before + space * 20_000 + behind
            assert coder.encode(text) == coder._base.encode_ordinary(text)
    endless = " " * 700_000 + "x"
    assert coder.decode(coder.encode(endless)) == endless.encode()


def test_texts_full_of_findings_take_linear_time():
    """Invented assignments; comparing each string with every span would take minutes."""
    text = "\n".join(f"token=abc{i}XYZ12345678 bearer q7Zp2xW9vK4mT8sR{i:08d}" for i in range(20_000))
    assert sum(s[0] == "assign" for s in secrets.find_secrets(text)) == 20_000
    touches = touching([(5, 9), (0, 20), (30, 31)])
    assert [touches(*s) for s in ((0, 1), (19, 25), (20, 30), (30, 40), (31, 40))] == [True, True, False, True, False]


def test_notices_are_found_without_their_names(spark, tmp_path):
    """Notices with other names, breaks and inserted words, and texts that only talk about licences."""
    notice = lambda label: licences.NOTICES[label][1]
    texts = ["/* Copyright 1999 A. Writer\n" + notice(label).replace(" ", "\n * ", 9) + " */ int x;" for label in licences.NOTICES]
    texts[0] = texts[0].replace("This program", "The program called Example").replace("Foundation", "Foundation, Inc., of Boston")
    texts += [notice("isc").replace("with or without fee", "for free"), "Permission to copy and modify this software is not granted.",
              "The GNU General Public License was published by the Free Software Foundation.", *("other words stand here",) * 30]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(licences.document_licences(spark, str(tmp_path)).collect(), key=lambda r: r.doc_id)
    for label, row in zip(licences.NOTICES, rows):
        assert label in row.labels.split(","), (label, row.labels)
        assert {"gpl-2.0", "gpl-3.0", "isc", "zlib"} & set(row.labels.split(",")) <= {label}
    assert [r.labels for r in rows[len(licences.NOTICES):]] == ["", "", "gpl", *[""] * 30]


def test_fences_follow_each_source(spark):
    """Signs are common in one source and junk in the other; the rows are made up."""
    text = lambda i, signs: " ".join([f"w{i}x{k}" for k in range(60)] + [f"a|{k}" for k in range(signs)])
    rows = [(i, text(i, i % 3), "en", "prose", 0) for i in range(300)]
    rows += [(1000 + i, text(i, 20 + i % 9), "en", "tables", 0) for i in range(300)] + [(5000, text(7, 40), "en", "prose", 0)]
    measured = quality.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n int"))
    kept = {r.doc_id for r in quality.judge(measured, quality.limits(measured)).filter("kept").collect()}
    assert kept == {r[0] for r in rows} - {5000}


def test_fences_fit_small_sources_and_repeats(spark):
    """A few tables among much prose, and a text that repeats a fifth of its words; the rows are made up."""
    text = lambda i, signs: " ".join([f"w{i}x{k}" for k in range(60)] + [f"a{i}|||{k}" for k in range(signs)])
    rows = [(i, text(i, 0), "en", "prose") for i in range(300)] + [(1000 + i, text(i, 20 + i % 3), "en", "tables") for i in range(20)]
    again = " ".join(f"again{k}" for k in range(10))
    rows += [(5000, f"{again} {text(7, 20)} {again}", "en", "prose"), (5001, f"{again} {text(8, 0)} {again}", "en", "prose")]
    measured = quality.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    judged = quality.judge(measured, quality.limits(measured)).collect()
    assert not any(r.base_failed for r in judged)
    assert {r.doc_id for r in judged if not r.kept} == {5000, 5001}
