"""Small labelled datasets for bootstrapping the classifiers until you have your own labels.

All examples are synthetic, generated from the word lists below with a seeded random number generator.
"""

from __future__ import annotations

import string
from collections.abc import Collection
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    upper,
    when,
    xxhash64,
)

from martwright.llm.columns import bounded_sample

# Domain name keywords of sites to exclude from a training corpus, grouped by topic.
UNWANTED_TOPICS = (
    "bet bets betting bingo blackjack bookie casino casinos gamble gambling jackpot poker roulette wager".split(),
    "cams erotic escorts fetish hookup nude nudes porn sexy stripper xxx".split(),
    "cialis counterfeit knockoff meds pills steroids viagra xanax".split(),
    "adserver backlinks clickbait payday popup spam sweepstakes".split(),
    "botnet keygen pirated torrents warez".split(),
)
# Words that are common in unwanted domain names but also appear in legitimate ones.
AMBIGUOUS_WORDS = """
    ads adult affiliate banners bonus buy cash cheap click crack credit dating deals discount download easy escort
    fast girls giveaway hack hot instant loans lottery lucky malware money odds offers pharma phishing prize replica
    rich scam sex slots spins torrent track tracker tracking win
""".split()
ORDINARY_TOPICS = (
    "academy archive college course education history library museum research school science university".split(),
    "article daily herald local magazine news opinion politics press report story times weather".split(),
    "bakery cooking food garden health home hospital kitchen recipes travel".split(),
    "art books cinema football music photo sport theatre".split(),
    "code data developer docs engineering forum guide manual project software support wiki".split(),
    "bank business city council energy government jobs law market".split(),
)
NEUTRAL_WORDS = (
    "best club farm free hub info live my now online site top web world".split()
)

# Words commonly found in source code identifiers and configuration keys.
CODE_WORDS = """
    abstract access account adapter address application array async attribute authentication background batch buffer
    build cache callback channel check child class client column command config configuration connection context
    controller count create current customer data database default delete description directory document download
    element enabled encoding environment error event exception export factory field file filter find format function
    get group handler header http image implementation import index information initialize input instance interface
    international item java json key language layout length library listener load local logger manager max message
    method module network next node number object option order output package parameter parse password path payload
    permission policy process product property provider query queue read repository request resource response result
    return schedule search secret server service session set settings size source status storage stream string
    system table task test thread timeout token transaction type update user util validate value version view window
    with worker write
""".split()
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)


def _table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _generate_labelled_url(rng: Random) -> dict:
    blocked = rng.random() < 0.2
    topic_words = rng.choice(UNWANTED_TOPICS if blocked else ORDINARY_TOPICS)
    # Possible (topic word count, ambiguous word count) pairs for the site name.
    word_counts = (
        [(1, 0), (1, 1), (1, 1), (2, 0), (0, 2), (0, 3)]
        if blocked
        else [(1, 0), (2, 0), (2, 0), (1, 1), (2, 1)]
    )
    num_topic, num_ambiguous = rng.choice(word_counts)
    name_words = rng.sample(topic_words, num_topic) + rng.sample(
        AMBIGUOUS_WORDS, num_ambiguous
    )
    name_words += rng.sample(NEUTRAL_WORDS, rng.randint(0, 1))
    rng.shuffle(name_words)
    host_parts = [
        *rng.choice([[], ["www"], ["m"], ["blog"]]),
        rng.choice(["", "", "-"]).join(name_words),
        "example",
    ]
    host = ".".join([*host_parts, rng.choice(["com", "net", "org"])])
    path_parts = [
        rng.choice(["en", "de", "fr", "es", "page", "index"]),
        *rng.sample(topic_words, rng.randint(0, 1)),
    ]
    page = f"{rng.randrange(10_000)}{rng.choice(['', '/', '.html', '.php'])}"
    return {
        "url": f"https://{host}/{'/'.join(path_parts)}/{page}",
        "title": " ".join(name_words),
        "blocked": blocked,
    }


def generate_labelled_urls(
    spark: SparkSession, rows: int = 20_000, seed: int = 0
) -> DataFrame:
    """Generate synthetic labelled URLs with columns ``url``, ``title`` and ``blocked``."""
    rng = Random(seed)
    return _table(spark, [_generate_labelled_url(rng) for _ in range(rows)])


def _random_identifier(rng: Random, vocabulary: list[str]) -> str:
    if rng.random() < 0.1:
        return rng.choice(["", "-", "/"]).join(
            f"{rng.randrange(10**width):0{width}}" for width in (8, 4, 4)
        )
    words = [
        rng.choice(CODE_WORDS if rng.random() < 0.25 else vocabulary)
        for _ in range(rng.randint(2, 4))
    ]
    if rng.random() < 0.25:
        number = rng.choice(
            [f"v{rng.randrange(10)}", rng.randrange(300), rng.randint(1990, 2030)]
        )
        words.insert(rng.randint(1, len(words)), str(number))
    capitalised = [word.capitalize() for word in words]
    variants = [
        words[0] + "".join(capitalised[1:]),
        "".join(capitalised),
        "-".join(capitalised),
        "_".join(words).upper(),
    ]
    return rng.choice(
        [*variants, *(separator.join(words) for separator in ("", "_", "-", "/"))]
    )


def generate_labelled_strings(
    spark: SparkSession, vocabulary: Collection[str], rows: int = 16_000, seed: int = 0
) -> DataFrame:
    """Generate random keys and identifiers built from ``vocabulary``, with columns ``sample`` and ``is_random``."""
    rng = Random(seed)
    words = sorted(filter(str.isascii, vocabulary)) or CODE_WORDS
    keys = (
        "".join(rng.choices(rng.choice(KEY_ALPHABETS), k=rng.randint(16, 48)))
        for _ in range(rows // 2)
    )
    samples = [{"sample": key, "is_random": True} for key in keys]
    samples += [
        {"sample": _random_identifier(rng, words), "is_random": False}
        for _ in range(rows // 2)
    ]
    return _table(spark, samples)


def sample_non_random_strings(
    docs: DataFrame,
    text_col: str = "text",
    max_documents: int = 200,
    max_rows: int = 20_000,
) -> DataFrame:
    """Sample negative examples from a corpus to supplement ``generate_labelled_strings``.

    Returns up to ``max_rows`` concatenated pairs of adjacent short words from up to ``max_documents`` documents.
    Training on them keeps compound words in the corpus's languages from being classified as random.
    """
    sample_df = bounded_sample(docs.select(col(text_col).alias("text")), max_documents)
    word_pairs = regexp_extract_all(
        "text", lit(r"(?<!\S)[A-Za-z][a-z]{1,13} [a-z]{2,14}(?!\S)"), 0
    )
    compounds_df = sample_df.select(explode(word_pairs).alias("pair")).select(
        replace("pair", lit(" ")).alias("word")
    )
    cased_word = when(pmod(F.hash("word"), lit(3)) == 0, upper("word")).otherwise(
        col("word")
    )
    negatives_df = compounds_df.select(
        cased_word.alias("sample"), lit(False).alias("is_random")
    ).distinct()
    return negatives_df.orderBy(xxhash64("sample")).limit(max_rows)
