"""Test replacing PII with surrogate values. All names, addresses and numbers here are synthetic."""

import hmac
import re
import unicodedata
from itertools import count

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from martwright.llm import queries
from martwright.llm.entities import GIVEN_NAMES
from martwright.llm.surrogates import replace_personal_data
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, get_physical_plan, prose, create_df

DOCS_SCHEMA = "doc_id string, text string"
TEXTS = {
    "email": "Write to jo.doe7@mail.example.org, or JO.DOE7@MAIL.EXAMPLE.ORG.",
    "email elsewhere": "jo.doe7@mail.example.org",
    "phone": "+1 (202) 555-0143 10.20.30.140 202.555.0143 +44 20 7946 0958",
    "card": "4111 1111 1111 1111 is 4111111111111111",
    "ids": "078-05-1120 DE00 1234 5678 9012 3456 78",
    "names": "Maria McBride met Peter Quill-Roe. Later Ms. McBride called Peter.",
    "cyrillic": "Пишет Ольга Кузнецова.",
    "greek": "Ο Νίκος Παπαδόπουλος",
    "bare": "McBride left. Who knows? Ask who knows, who cares and who came.",
    "ordinary word": "Dr. Who met Who.",
    "titles": "Mrs. Gertrude and Mr. Wolfgang, Mr. Smith and Mrs. Smith, Mrs. James",
    "forms": "John F. Kennedy, Laura van der Berg, JOHN SMITH and Dr. J.R. Tolkien",
    "dialled": "+442079460958 and +44 (0)20 7946 0958 and 1202-555-0143",
    "shouted": "THE ANA SAID MS DOS",
    "long": f"{prose(1, 40_000)} jo.doe7@mail.example.org",
    "clean": "Apache License, Version 2.0. Pi is 3.1415926535897932, build 1.2.3.4.5, 999.1.1.1, ab4111111111111111cd",
}


def pseudonymise_texts(spark, texts, key="test key"):
    return dict(
        collect_rows(
            replace_personal_data(
                create_df(spark, DOCS_SCHEMA, list(texts.items())), key
            ),
            "doc_id",
            "text",
        )
    )


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def result(spark):
    return pseudonymise_texts(spark, TEXTS)


def test_email_surrogate_preserves_format_and_is_consistent_across_case_and_documents(
    result,
):
    lower, upper = re.fullmatch(r"Write to (\S+), or (\S+)\.", result["email"]).groups()
    assert (
        re.fullmatch(r"[a-z]{2}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.org", lower)
        and lower != TEXTS["email elsewhere"]
    )
    assert upper == lower.upper() and result["email elsewhere"] == lower
    assert result["long"] == TEXTS["long"].replace(TEXTS["email elsewhere"], lower)


def test_number_surrogates_preserve_format_and_are_consistent_across_formats(result):
    for name in ("phone", "card", "ids"):
        assert re.sub(r"\d", "0", result[name]) == re.sub(r"\d", "0", TEXTS[name])
    _, area_code, local_number, ip_address, dotted_phone, country_code, *_ = result[
        "phone"
    ].split()
    assert result["phone"].startswith("+1 ") and country_code == "+44"
    assert (
        re.findall(r"\d+", area_code + local_number)
        == dotted_phone.split(".")
        != ["202", "555", "0143"]
    )
    assert ip_address != "10.20.30.140" and all(
        int(octet) < 256 for octet in ip_address.split(".")
    )
    spaced_card, card_digits = result["card"].split(" is ")
    assert (
        spaced_card.replace(" ", "") == card_digits != "4111111111111111"
        and card_digits[0] == "4"
        and passes_luhn(card_digits)
    )
    assert "078-05-1120" not in result["ids"] and "1234 5678" not in result["ids"]


def test_name_surrogates_preserve_gender_script_and_coreference(result):
    female_name, surname, male_name = re.fullmatch(
        r"(\w+) (\w+) met (\w+) \S+\. Later Ms\. \2 called \3\.", result["names"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Latin", "female"]
        and male_name in GIVEN_NAMES["Latin", "male"]
    )
    assert re.fullmatch("[A-Z][a-z][A-Z][a-z]{4}", surname) and not re.search(
        "Maria|McBride|Peter|Quill", result["names"]
    )
    given_name, surname = re.fullmatch(
        r"Пишет (\w+) ([А-Я][а-я]{5}ова)\.", result["cyrillic"]
    ).groups()
    assert (
        given_name in GIVEN_NAMES["Cyrillic", "female"]
        and given_name != "Ольга"
        and surname != "Кузнецова"
    )
    given_name, surname = re.fullmatch(
        r"Ο (\w+) ([Α-Ω][α-ω]{9}ος)", result["greek"]
    ).groups()
    assert given_name in GIVEN_NAMES["Greek", "male"] and given_name != "Νίκος"


def test_text_resembling_pii_is_unchanged(result):
    assert result["clean"] == TEXTS["clean"] and result["shouted"] == TEXTS["shouted"]


def test_phone_surrogate_is_consistent_across_dialling_formats(result):
    *_, national_number, _, area_code, prefix, line_number = result["phone"].split()
    expected = [
        f"+44{area_code}{prefix}{line_number}",
        f"+44 (0){area_code} {prefix} {line_number}",
        "1" + national_number.replace(".", "-"),
    ]
    assert result["dialled"] == " and ".join(expected)


def test_detected_name_is_replaced_across_documents_unless_common_word(result):
    assert result["bare"] == TEXTS["bare"].replace(
        "McBride", result["names"].split()[1]
    )
    assert re.fullmatch(r"Dr\. (?!Who)(\w+) met \1\.", result["ordinary word"])


def test_gender_is_inferred_from_consistent_titles(result):
    assert re.fullmatch(
        r"Mrs\. \w+ina and Mr\. \w+ius, Mr\. (\w{5}) and Mrs\. \1, Mrs\. \w+ina",
        result["titles"],
    )


def test_detects_names_with_initials_particles_and_uppercase(result):
    pattern = (
        r"(\w+) F\. \w{7}, \w+ van der \w{4}, ([A-Z]+) ([A-Z]+) and Dr\. J\.R\. \w{7}"
    )
    given_name, upper_given_name, surname = re.fullmatch(
        pattern, result["forms"]
    ).groups()
    assert (
        upper_given_name == given_name.upper()
        and f"Mr. {surname.title()} and" in result["titles"]
    )
    assert not re.search("John|Kennedy|Laura|Berg|SMITH|Tolkien", result["forms"])


def test_replaces_names_with_any_cased_letter_and_preserves_script(spark):
    capitals = [
        char for char in map(chr, range(0x20000)) if unicodedata.category(char) == "Lu"
    ]
    capitals_df = create_df(spark, "capital string", list(zip(capitals))).filter(
        col("capital").rlike(r"\p{Lu}")
    )
    names = [
        capital + capital.lower() * 6 for (capital,) in collect_rows(capitals_df)
    ] + ["Արամ", "Nguyễn", "Tha\u0309o"]
    texts = pseudonymise_texts(spark, {name: f"Dr. {name}" for name in names})
    surrogates = {name: text.removeprefix("Dr. ") for name, text in texts.items()}

    def get_scripts(word):
        return {
            unicodedata.name(letter).split()[0] for letter in word if letter.isalpha()
        }

    original_names = set(map(str.lower, names))
    surrogate_names = set(map(str.lower, surrogates.values()))
    assert len(surrogate_names - original_names) == len(original_names)
    output_scripts = set().union(*map(get_scripts, surrogates.values()))
    assert len(output_scripts) == 14 and all(
        len(get_scripts(surrogate)) == 1 for surrogate in surrogates.values()
    )
    assert all(
        get_scripts(surrogates[name]) == get_scripts(name)
        for name in names
        if get_scripts(name) <= output_scripts
    )
    assert all(
        surrogate.isascii()
        for surrogate in surrogates.values()
        if get_scripts(surrogate) == {"LATIN"}
    )


def test_surrogate_generation_and_collision_checks_match_python_implementation(spark):
    def compute_digest(address):
        return hmac.digest(
            b"test key", f"ip_address:{address}".encode(), "sha256"
        ).hex()

    def generate_candidate(address, attempt):
        seed = xxhash.xxh64_intdigest(
            attempt.to_bytes(4, "little"),
            xxhash.xxh64_intdigest(compute_digest(address).encode(), 42),
        )
        hashes = (
            xxhash.xxh64_digest(offset.to_bytes(4, "little"), seed)
            for offset in (0, 2, 4, 6)
        )
        hash_values = (int.from_bytes(digest, "big", signed=True) for digest in hashes)
        return ".".join(
            str(value % (10 if attempt < 3 else 256)) for value in hash_values
        )

    addresses = [".".join(f"{number:04}") for number in range(0, 10_000, 3)]
    used_addresses = set(addresses)
    expected = {}
    attempts = count()
    while pending := sorted(set(addresses) - set(expected), key=compute_digest):
        attempt = next(attempts)
        for address in pending:
            if (
                candidate := generate_candidate(address, attempt)
            ) not in used_addresses:
                used_addresses.add(expected.setdefault(address, candidate))
    assert (
        next(attempts) > 3
        and pseudonymise_texts(spark, {address: address for address in addresses})
        == expected
    )


def test_surrogates_are_deterministic_per_key(spark, result):
    texts = {"card": TEXTS["card"]}
    assert (
        pseudonymise_texts(spark, texts)["card"]
        == result["card"]
        != pseudonymise_texts(spark, texts, "another key")["card"]
    )


def test_surrogates_are_unique_and_disjoint_from_originals_when_value_space_is_nearly_full(
    spark,
):
    addresses = [
        f"{a}.{b}.{c}.{d}"
        for a in range(6)
        for b in range(10)
        for c in range(10)
        for d in range(10)
    ]
    surrogates = pseudonymise_texts(spark, {"all": " ".join(addresses)})["all"].split()
    assert len(set(surrogates)) == len(addresses) and not set(surrogates) & set(
        addresses
    )


def test_handles_edge_case_texts_duplicate_rows_and_column_collisions(spark):
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, TEXTS["card"], TEXTS["card"]]]
    colliding_columns = {
        name: lit(name)
        for name in ("surrogates", "_edits", "_text_key", "kind", "entity")
    }
    actual = replace_personal_data(
        create_df(spark, DOCS_SCHEMA, rows).withColumns(colliding_columns), "test key"
    ).collect()
    assert sorted(
        (row.text for row in actual if not row.surrogates), key=repr
    ) == sorted(EDGE_CASE_TEXTS, key=repr)
    first, second = (row for row in actual if row.surrogates)
    assert (
        first == second
        and [edit.kind for edit in first.surrogates] == ["card", "card"]
        and first["_edits"] == "_edits"
    )
    assert (
        replace_personal_data(create_df(spark, DOCS_SCHEMA, []), "test key").count()
        == 0
    )


def test_replaces_all_corpus_pii_and_preserves_other_text(spark, medium_dir, texts):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    result_df = queries.pseudonymised_documents(spark, medium_dir)
    actual = dict(collect_rows(result_df, "doc_id", "text"))
    assert actual.keys() == texts.keys() and "Python" not in get_physical_plan(
        result_df
    )
    assert all(
        pii_pattern.sub("", actual[doc_id]) == pii_pattern.sub("", text)
        for doc_id, text in texts.items()
    )
    originals, surrogates = (
        {
            entity.lower()
            for text in corpus.values()
            for entity in pii_pattern.findall(text)
        }
        for corpus in (texts, actual)
    )
    assert len(originals) == len(surrogates) > 20 and not originals & surrogates
