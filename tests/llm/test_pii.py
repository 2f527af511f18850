"""All names, numbers, keys and credentials in these tests are synthetic."""

import re

import pytest

from stockloom.llm import queries
from stockloom.llm.pii import find_entities, replace_pii
from stockloom.llm.pii_detection import PiiDetector, luhn_remainder
from stockloom.llm.pii_surrogates import generate_surrogate, apply_original_format
from tests.helpers import assert_same_rows, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    make_df,
    make_document_rows,
    with_invalid_utf8,
    with_clashing_columns,
)

KEY = b"test key"
DETECTOR = PiiDetector()


def detect_pii(text):
    return [(text[m.start : m.end], m.kind) for m in DETECTOR.mentions(text)]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize(
    ("context", "written", "kind"),
    [
        ("mail {}.", "Jo.Doe+1@mail7.example.com", "email"),
        ("call +1 {},", "(017) 555-7713", "phone"),
        ("call {}", "202 555 0143", "phone"),
        ("call +33 {}", "6 12 34 56 78", "phone"),
        ("call +1{}", "2025550143", "phone"),
        ("from {}.", "192.0.2.44", "ipv4"),
        ("card {}!!", "4111 1111 1111 1111", "card"),
        ("card {}", "378282246310005", "card"),
        ("pay {} now", "DE89 3704 0044 0532 0130 00", "iban"),
        ("id {}", "123-45-6789", "national_id"),
        ('token = "{}"', "0a1B2c3d4e5f", "secret"),
    ],
)
def test_surrogate_preserves_entity_format(context, written, kind):
    (mention,) = DETECTOR.mentions(context.format(written))
    assert detect_pii(context.format(written)) == [(written, kind)]
    surrogate = apply_original_format(
        written, kind, generate_surrogate(KEY, kind, mention.value)
    )
    assert surrogate != written and shape(surrogate) == shape(written)
    assert detect_pii(context.format(surrogate)) == [(surrogate, kind)]
    assert generate_surrogate(b"other", kind, mention.value) != generate_surrogate(
        KEY, kind, mention.value
    )
    assert kind != "card" or luhn_remainder(surrogate.replace(" ", "")) == 0


def test_detector_avoids_false_positives():
    text = "v1.2.3.4.5 at 12:30:45 on 2024-01-31, 999.1.1.1, 1234567890123, a@b."
    assert (
        detect_pii(text) == detect_pii("Paul said Mary Mary, in dead::beef:cafe") == []
    )
    assert detect_pii("a" * 200_000 + "@" + "1" * 200_000) == []
    assert detect_pii("via 2001:DB8::0001.") == [("2001:DB8::0001", "ipv6")]


def test_names_preserve_gender_and_script():
    assert detect_pii(
        "Mary Stone's stone. Mr. Kim Lee, Dr. Who and STONE met Анна Иванова."
    ) == [
        ("Mary", "female_name"),
        ("Stone", "surname"),
        ("Kim", "male_name"),
        ("Lee", "surname"),
        ("Who", "surname"),
        ("STONE", "surname"),
        ("Анна", "female_name"),
        ("Иванова", "surname"),
    ]
    expected_patterns = {
        ("female_name", "mary"): "[a-z]+(a|ette)",
        ("male_name", "john"): "[a-z]+(o|us|an|ert|old)",
        ("female_name", "анна"): "[а-я]+[ая]",
        ("surname", "иванова"): "[а-я]+(ова|ина|ская)",
        ("surname", "иванов"): "[а-я]+(ов|ин|ский)",
        ("male_name", "ιωάννης"): "[α-ω]+ς",
    }
    for entity, pattern in expected_patterns.items():
        assert all(
            re.fullmatch(pattern, generate_surrogate(KEY, *entity, n))
            for n in range(20)
        )


def test_chinese_and_korean_names_preserve_gender_script_and_length():
    assert detect_pii("王小明先生见了李女士。王小明不是国王") == [
        ("王", "surname"),
        ("小明", "male_name"),
        ("李", "surname"),
        ("王", "surname"),
        ("小明", "male_name"),
    ]
    assert detect_pii("김민수 씨는 김치를 먹는다") == [
        ("김", "surname"),
        ("민수", "neutral_name"),
    ]
    female_names, male_names = (
        "".join(generate_surrogate(KEY, kind, "小明", n) for n in range(4))
        for kind in ("female_name", "male_name")
    )
    assert re.fullmatch("[\u4e00-\u9fff]{16}", female_names + male_names) and not set(
        female_names
    ) & set(male_names)
    assert re.fullmatch("[가-힣]{2}", generate_surrogate(KEY, "neutral_name", "민수"))


def test_infers_unknown_name_gender_from_corpus(spark):
    texts = ["Ms. Kim Lee", "Dr. Kim Lee", "Ms. Sam Lee", "Mr. Sam Lee", "Dr. Sam Lee"]
    docs_df = make_df(spark, make_document_rows([*texts, "王小明先生 王小明"]))
    replaced_df = replace_pii(docs_df, KEY).sort("doc_id")
    explicit, inferred, *ambiguous, (with_honorific, without_honorific) = (
        row.text.split() for row in replaced_df.collect()
    )
    assert explicit[1:] == inferred[1:] != ["Kim", "Lee"]
    assert len({given_name for _, given_name, _ in ambiguous}) == 3
    assert (
        with_honorific == f"{without_honorific}先生" and without_honorific != "王小明"
    )


def test_surrogates_are_consistent_across_documents(spark):
    texts = [
        "Mary Stone|+1 (202) 555-0143|ann@example.org|bob@example.org",
        "Mrs. STONE|202.555.0143|ANN@EXAMPLE.ORG",
    ]
    docs_df = with_clashing_columns(
        make_df(spark, make_document_rows(texts) * 2 + EDGE_CASE_ROWS)
    )
    replaced_df = replace_pii(docs_df, KEY)
    first, duplicate, second, _ = (
        replaced_df.filter("size(spans) > 0").orderBy("doc_id").collect()
    )
    assert first == duplicate

    def extract_surrogates(row):
        return [row.text[span.start : span.end] for span in row.spans]

    _, surname, phone, ann_email, bob_email = extract_surrogates(first)
    assert extract_surrogates(second) == [
        surname.upper(),
        re.sub(r"\W+", ".", phone[1:]),
        ann_email.upper(),
    ]
    assert ann_email != bob_email and ann_email.split("@")[1] == bob_email.split("@")[1]
    assert not re.search(
        "mary|stone|555.0143|example", (first.text + second.text).lower()
    )
    assert_same_rows(
        replaced_df.filter("size(spans) = 0").select("doc_id", "text", "source"),
        EDGE_CASE_ROWS,
    )
    assert_columns_untouched(replaced_df, docs_df)


def test_resolves_surrogate_collisions(spark):
    originals = [".".join(str(n)) for n in range(1111, 1600)]
    assert len(
        {generate_surrogate(KEY, "ipv4", address) for address in originals}
    ) < len(originals)
    docs_df = make_df(spark, make_document_rows([*originals, " ".join(originals)]))
    replaced_df = replace_pii(docs_df, KEY).sort("doc_id")
    *surrogates, combined_text = (row.text for row in replaced_df.collect())
    assert combined_text.split() == surrogates
    assert len(set(surrogates) - set(originals)) == len(originals)


def test_detects_pii_in_text_with_invalid_utf8(spark):
    docs_df = with_invalid_utf8(make_df(spark, make_document_rows(["ann@example.org"])))
    assert values(find_entities(docs_df, DETECTOR), "value") == [("ann@example.org",)]


def test_empty_table(spark):
    assert replace_pii(make_df(spark, []), KEY).isEmpty()


def test_query_replaces_all_structured_pii_in_sample(spark, sample_dir):
    original_texts = dict(
        values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    replaced_texts = dict(
        values(queries.pii_surrogates(spark, sample_dir), "doc_id", "text")
    )
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{16}|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}"
    )
    original_pii = set(pii_pattern.findall(" ".join(original_texts.values())))
    assert original_pii and not original_pii & set(
        pii_pattern.findall(" ".join(replaced_texts.values()))
    )
    assert all(
        replaced_texts[doc_id] == text
        for doc_id, text in original_texts.items()
        if not re.search(r"\d", text)
    )
