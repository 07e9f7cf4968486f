"""Pseudonymise PII with keyed surrogates that preserve type, gender, script and format.

Across the corpus, every mention of an entity gets the same surrogate, distinct entities get distinct
surrogates, and no generated surrogate matches a real entity. Everything runs in Spark SQL. Intermediate
tables identify entities only by keyed digests, and only texts that mention an entity are shuffled.
"""

from __future__ import annotations

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_repeat,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from martwright.functions.nested import evaluate_once, let
from martwright.llm import entities
from martwright.llm.columns import (
    nested_literal,
    total,
    unique_column_name,
    with_struct_fields,
)
from martwright.operators.joins import IdSet, join_per_key
from martwright.session import written_out

MAX_DRAWS = 64

_DRAWS_PER_WIDTH = 3
# Sentinel added to the set of name hashes to represent all mentions detected by pattern alone.
_PATTERN_MATCHED = 0
# Possible values of each shape placeholder at even and odd positions; consonants and vowels alternate.
_PLACEHOLDER_ALPHABETS = {
    **{
        placeholder: (list(alphabet.consonants), list(alphabet.vowels))
        for placeholder, alphabet in entities.ALPHABETS.items()
    },
    "#": (list("0123456789"),) * 2,
    "T": (list(map(str, range(10, 100))),) * 2,
    "H": (list(map(str, range(100, 256))),) * 2,
    "O": (list(map(str, range(256))),) * 2,
}


def _digest(key: bytes, kind: Column, value: Column) -> Column:
    """Compute the HMAC-SHA-256 of an entity."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    message = concat_ws(":", kind, value).cast("binary")
    return sha2(concat(outer_key, unhex(sha2(concat(inner_key, message), 256))), 256)


def _build_given_name_mapping(key: bytes) -> dict[str, dict[str, str]]:
    """Map each known given name to the next of the same script and gender, in a cyclic order derived from ``key``."""
    mapping = {}
    for (_, gender), names in entities.GIVEN_NAMES.items():
        ring = sorted(
            (name.lower() for name in names),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        mapping |= {
            name: {"value": next_name, "gender": gender}
            for name, next_name in zip(ring, ring[1:] + ring[:1])
        }
    return mapping


def _append_luhn_digit(digits: Column) -> Column:
    """Append the Luhn check digit to ``digits``."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    checksum = total(transform(split(reverse(digits), ""), weight_digit)).cast("int")
    return concat(digits, pmod(-checksum, lit(10)).cast("string"))


def _generate_candidate(attempt: int) -> Column:
    """Generate the candidate surrogate for ``attempt``, widening the shape every few collisions to avoid exhaustion."""
    kind, shape = col("kind"), col("shape")
    if extra_width := attempt // _DRAWS_PER_WIDTH:
        widened_shape = regexp_replace(
            shape,
            f"^(.*?)([#{''.join(entities.ALPHABETS)}])",
            "$1" + "$2" * (1 + extra_width),
        )
        shape = when(kind == "ip_address", "O.O.O.O").otherwise(widened_shape)

    def fill_placeholder(character: Column, index: Column) -> Column:
        choices = try_element_at(
            nested_literal(_PLACEHOLDER_ALPHABETS, "map<string, array<array<string>>>"),
            character,
        )[index % 2]
        hash_value = xxhash64("entity", lit(attempt), index)
        return coalesce(
            let(
                choices,
                lambda values: values[pmod(hash_value, size(values)).cast("int")],
            ),
            character,
        )

    candidate = array_join(transform(split(shape, ""), fill_placeholder), "")
    return let(
        candidate,
        lambda value: when(kind == "card", _append_luhn_digit(value)).otherwise(value),
    )


def assign_surrogates(entities_df: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``entity`` based on its ``kind`` and ``shape``.

    Each round generates a candidate for every unassigned entity. Candidates that collide with a real entity,
    a known given name or an assigned surrogate are rejected. If several entities get the same candidate, it
    goes to the one with the smallest digest. The remaining entities retry in the next round.
    """
    given_name = explode(
        nested_literal(list(_build_given_name_mapping(key)), "array<string>")
    ).alias("name")
    names_df = entities_df.sparkSession.range(1, numPartitions=1).select(given_name)
    reserved_df = names_df.select(_digest(key, lit("name"), col("name")))
    used_df = entities_df.select("entity").union(reserved_df).toDF("claim")
    pending_df = entities_df
    assigned_dfs = []
    is_first_claim = (
        row_number().over(
            Window.partitionBy("claim").orderBy(asc_nulls_first("entity"))
        )
        == 1
    )
    for attempt in range(MAX_DRAWS):
        candidates_df = with_struct_fields(
            pending_df, struct(_generate_candidate(attempt).alias("surrogate"))
        )
        claims_df = candidates_df.withColumn(
            "claim", _digest(key, col("kind"), col("surrogate"))
        )
        ranked_df = claims_df.unionByName(used_df, allowMissingColumns=True).withColumn(
            "won", is_first_claim
        )
        ranked_df = written_out(ranked_df.filter(isnotnull("entity")))
        assigned_dfs.append(ranked_df.filter("won").select("entity", "surrogate"))
        used_df = used_df.union(ranked_df.filter("won").select("claim"))
        pending_df = ranked_df.filter("NOT won").select(*entities_df.columns)
        if pending_df.isEmpty():
            return reduce(DataFrame.union, assigned_dfs)
    raise RuntimeError(f"some entities have no free surrogate after {MAX_DRAWS} draws")


def _word_hash(key: bytes, word: Column | str) -> Column:
    """Compute a keyed, case-insensitive hash of a word.

    This is much cheaper than an HMAC, so it can run on every word. A rare collision only replaces an extra word.
    """
    return xxhash64(lit(key), lower(word)).alias("word_hash")


def _extract_person_names(texts: DataFrame, key: bytes) -> DataFrame:
    """Extract the hashed words of full names, deduplicated per text and ``gender`` inferred from the title."""
    names_df = texts.select(
        "text_key", explode(entities.extract_full_names(col("text"))).alias("name")
    )
    gender = entities.infer_gender_from_title(col("name")).alias("gender")
    words_df = names_df.select(
        "text_key",
        gender,
        posexplode(entities.extract_name_words(col("name"))).alias("at", "word"),
    )
    first_word_gender = when(col("at") == 0, col("gender")).alias("gender")
    return words_df.select(
        "text_key", _word_hash(key, "word"), first_word_gender
    ).distinct()


def _compute_name_stats(
    texts: DataFrame, names_df: DataFrame, name_hashes: IdSet, key: bytes
) -> DataFrame:
    """Each name's ``gender``, if its titles agree, and whether it ``is_rare``: seldom written as an ordinary word."""
    words_df = texts.select(
        explode(regexp_extract_all("text", lit(r"[\p{L}\p{M}]++"), 0)).alias("word")
    )
    occurrences_df = name_hashes.rows_in(
        words_df.select(_word_hash(key, "word"), "word")
    )
    # Names containing a hyphen or apostrophe have no counted occurrences, so they default to rare.
    capitalised_margin = F.sum(
        when(col("word").rlike(r"^\p{Ll}"), -1).when(isnotnull("word"), 1)
    )
    gender = when(F.min("gender") == F.max("gender"), F.min("gender")).alias("gender")
    combined_df = occurrences_df.unionByName(names_df, allowMissingColumns=True)
    return combined_df.groupBy("word_hash").agg(
        gender, coalesce(capitalised_margin > 0, lit(True)).alias("is_rare")
    )


def _build_mention_metadata(candidates_df: DataFrame, key: bytes) -> DataFrame:
    """Replace raw mentions with metadata, deduplicated per text. ``swap`` holds a known given name's replacement."""
    mention, kind, value = map(col, ("mention", "kind", "value"))
    given_name_map = nested_literal(
        _build_given_name_mapping(key),
        "map<string, struct<value: string, gender: string>>",
    )
    classified_df = candidates_df.withColumn("kind", entities.classify_mention(mention))
    return (
        classified_df.withColumn("value", entities.normalise_mention(mention, kind))
        .select(
            *candidates_df.drop("mention").columns,
            "kind",
            _digest(key, kind, value).alias("entity"),
            entities.extract_shape(value, kind).alias("shape"),
            entities.extract_layout(mention, kind).alias("layout"),
            try_element_at(given_name_map, value).alias("swap"),
        )
        .distinct()
    )


def _find_mentions(texts: DataFrame, key: bytes) -> tuple[DataFrame, str]:
    """Return the mentions, one row per distinct text and match index (``place``), and the regex that matched them."""

    def extract_matches(df: DataFrame, pattern: str) -> DataFrame:
        matches_df = df.select(
            "text_key",
            evaluate_once(regexp_extract_all("text", lit(pattern), 0)).alias("all"),
        )
        return matches_df.select(
            "text_key", posexplode("all").alias("place", "mention")
        )

    names_df = written_out(_extract_person_names(texts, key))
    if names_df.isEmpty():
        structured_df = extract_matches(
            texts.filter(col("text").rlike("[0-9@]")), entities.STRUCTURED_PII_PATTERN
        )
        return (
            written_out(
                _build_mention_metadata(structured_df, key).withColumn(
                    "gender", lit(None).cast("string")
                )
            ),
            entities.STRUCTURED_PII_PATTERN,
        )
    name_hashes = IdSet.of(
        names_df.select("word_hash").union(
            texts.sparkSession.range(_PATTERN_MATCHED, _PATTERN_MATCHED + 1)
        ),
        "word_hash",
    )
    word_hash = when(col("mention").rlike("[0-9@]"), _PATTERN_MATCHED).otherwise(
        _word_hash(key, "mention")
    )
    candidates_df = _build_mention_metadata(
        name_hashes.rows_in(
            extract_matches(texts, entities.CANDIDATE_PATTERN).withColumn(
                "word_hash", word_hash
            )
        ),
        key,
    )
    introduced_df = names_df.select(
        "text_key", "word_hash", lit(True).alias("is_introduced")
    ).distinct()
    enriched_df = join_per_key(
        candidates_df,
        _compute_name_stats(texts, names_df, name_hashes, key),
        ["word_hash"],
        "left",
    )
    enriched_df = enriched_df.join(introduced_df, ["text_key", "word_hash"], "left")
    return (
        written_out(enriched_df.filter("kind <> 'name' OR is_introduced OR is_rare")),
        entities.CANDIDATE_PATTERN,
    )


def _collect_edits_per_text(mentions: DataFrame, key: bytes) -> DataFrame:
    """Collect ``edits`` per ``text_key``: the match index, kind and surrogate of every mention, in order."""
    swap, gender = col("swap"), col("gender")
    mentions = mentions.withColumn(
        "swapped", when(gender.isNull() | (gender == swap["gender"]), swap["value"])
    )
    shape = entities.with_gendered_ending(col("shape"), gender).alias("shape")
    entities_df = written_out(
        mentions.filter(isnull("swapped")).select("entity", "kind", shape).distinct()
    )
    resolved_df = mentions.join(assign_surrogates(entities_df, key), "entity", "left")
    replacement = entities.apply_layout(
        coalesce("swapped", "surrogate"), col("layout"), col("kind")
    )
    sorted_edits = sort_array(
        collect_list(struct("place", "kind", replacement.alias("surrogate")))
    )
    return written_out(resolved_df.groupBy("text_key").agg(sorted_edits.alias("edits")))


def _apply_edits(text: Column, edits: Column, pattern: str) -> Column:
    def pad_with_nulls(edit: Column, index: Column) -> Column:
        num_skipped = edit.place - coalesce(get(edits, index - 1).place + 1, lit(0))
        return array_append(
            array_repeat(lit(None).cast("string"), num_skipped), edit.surrogate
        )

    surrogates = flatten(transform(edits, pad_with_nulls))
    matches = regexp_extract_all(text, lit(pattern), 0)
    replacements = zip_with(
        surrogates, matches, lambda surrogate, match: coalesce(surrogate, match)
    )
    return array_join(
        zip_with(
            split(text, pattern),
            replacements,
            lambda segment, replacement: concat_ws("", segment, replacement),
        ),
        "",
    )


def replace_personal_data(
    docs: DataFrame, key: str, text_col: str = "text", report_col: str = "surrogates"
) -> DataFrame:
    """Replace PII in each full text and add ``report_col``, listing each mention's kind and surrogate in order.

    Covers e-mail and IPv4 addresses, phone, card, account and national ID numbers, and names. Numbers keep their
    separators and country code, card numbers pass the Luhn check, and letters keep their script and case. Names
    keep the gender inferred from their title, ending or the given name list; initials and particles are unchanged.
    Each word of a name is replaced throughout the text containing the full name, and in all other texts if the
    word is usually capitalised in the corpus. The result is deterministic for a given ``key`` and corpus.

    Null texts, empty texts and texts without entities are unchanged and get an empty report. No other column
    is read, duplicate rows get identical texts, and empty input gives empty output.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    text_key_col = unique_column_name(docs, "text_key")
    edits_col = unique_column_name(docs, "edits")
    keyed_df = docs.withColumn(text_key_col, unhex(sha2(text_col, 256)))
    mentions, pattern = _find_mentions(
        keyed_df.select(text_col, text_key_col).toDF("text", "text_key"), key.encode()
    )
    edits_df = _collect_edits_per_text(mentions, key.encode()).toDF(
        text_key_col, edits_col
    )
    affected_keys = IdSet.of(edits_df, text_key_col)
    report = transform(edits_col, lambda edit: edit.dropFields("place"))
    replaced_df = join_per_key(
        affected_keys.rows_in(keyed_df), edits_df, [text_key_col]
    )
    replaced_df = replaced_df.withColumns(
        {
            text_col: _apply_edits(col(text_col), col(edits_col), pattern),
            report_col: report,
        }
    )
    empty_report = array().cast(replaced_df.schema[report_col].dataType)
    return (
        affected_keys.rows_outside(keyed_df)
        .withColumn(report_col, empty_report)
        .drop(text_key_col)
        .union(replaced_df.drop(text_key_col, edits_col))
    )
