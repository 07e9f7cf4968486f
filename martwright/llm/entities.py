"""PII detection in text, with masked shapes and layouts that describe each mention without exposing its value."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    rpad,
    split,
    upper,
    when,
    zip_with,
)

from martwright.functions.nested import let


class Alphabet(NamedTuple):
    """A script's regex name and the lowercase consonants and vowels that alternate in its surrogate words."""

    script: str
    consonants: str
    vowels: str

    @classmethod
    def starting_at(cls, script: str, code_point: int) -> Alphabet:
        """Build an alphabet that uses the script's first 24 lowercase letters as both consonants and vowels."""
        letters = "".join(map(chr, range(code_point, code_point + 24)))
        return cls(script, letters, letters)


# All scripts with uppercase letters, keyed by the placeholder used to mask their letters.
ALPHABETS = {
    "L": Alphabet("Latin", "bcdfghjklmnprstvz", "aeiou"),
    "G": Alphabet("Greek", "βγδζθκλμνξπρτφχ", "αεηιουω"),
    "C": Alphabet("Cyrillic", "бвгджзклмнпрстфх", "аеиоуя"),
    "A": Alphabet("Armenian", "բգդզթլկհմնպսվտր", "աեիո"),
    "E": Alphabet("Georgian", "ბგდვზთკლმნპრსტ", "აეიოუ"),
    "K": Alphabet.starting_at("Cherokee", 0xAB70),
    "P": Alphabet("Coptic", "ⲃⲅⲇⲕⲗⲙⲛⲡⲣⲥⲧ", "ⲁⲉⲏⲓⲟ"),
    "I": Alphabet.starting_at("Glagolitic", 0x2C30),
    "D": Alphabet.starting_at("Deseret", 0x10428),
    "S": Alphabet.starting_at("Osage", 0x104D8),
    "U": Alphabet.starting_at("Old_Hungarian", 0x10CC0),
    "W": Alphabet.starting_at("Warang_Citi", 0x118C0),
    "M": Alphabet.starting_at("Medefaidrin", 0x16E60),
    "F": Alphabet.starting_at("Adlam", 0x1E922),
}

# Common given names by script and typical gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Aisha Alice Amanda Ana Anna Barbara Camille Carmen Catherine Claire Claudia Elena Elizabeth
        Emily Emma Fatima Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret
        Maria Marie Mary María Monika Nancy Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Alejandro Andreas Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel
        David Edward François George Hans Henry Ivan Jacques James Javier John Joseph José Juan Jürgen Kevin Klaus Luis
        Matthew Michael Miguel Mohammed Paul Pedro Peter Pierre Rahul Richard Robert Stefan Thomas William""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta".split(),
    "male": "Mr Herr Monsieur Señor Sr".split(),
    None: "Mx Dr Prof".split(),
}
PARTICLES = "al bin da de del della den der di du ibn la le van von".split()
# Surname suffixes that indicate gender; surrogates preserve them.
GENDERED_ENDINGS = (
    "dóttir ová ova ska ski son ова ева ина ская ов ев ин ский ος ης ας ου".split()
)
# Surrogate name suffixes, keyed by script placeholder, for when only a title indicates gender.
ENDINGS_BY_GENDER = {
    "female": {"L": "ina", "G": "ια", "C": "ина"},
    "male": {"L": "ius", "G": "ος", "C": "ий"},
}

_LETTER = "A-Za-zÀ-ÖØ-öø-ɏḀ-ỿΆ-ώЀ-ӿ"
_STARTS = rf"(?<![{_LETTER}\d])"
_ENDS = rf"(?![{_LETTER}\d])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NORTH_AMERICAN_PHONE = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
_INTERNATIONAL_PHONE = r"\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,12}"
# Calling codes have three digits, except these shorter ones. A trunk prefix "(0)" is not part of the number either.
_CALLING_CODE_PATTERN = (
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3}"
)
_COUNTRY_CODE = (
    rf"^(?:\+(?:{_CALLING_CODE_PATTERN})(?: ?\(0\))?|1(?=(?:\D*\d){{10}}\z))"
)

# Regexes for the entity types that can be identified by format, in order of precedence.
PATTERNS = {
    "email": rf"(?<![._%+-])[{_LETTER}\d._%+-]++@(?:[{_LETTER}\d-]++\.){{1,16}}[{_LETTER}]{{2,}}",
    "ip_address": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "bank_account": rf"[A-Z]{{2}}\d{{2}}(?: ?[A-Z]{{4}})?(?: ?\d{{4}}){{3,6}}(?: ?\d{{1,3}})?{_ENDS}",
    "card": rf"(?<!\d\.)(?:\d{{4}}(?:[ -]?\d{{4}}){{3}}|3\d{{3}}[ -]\d{{6}}[ -]\d{{5}}|[3-6]\d{{12,18}}){_ENDS}",
    "national_id": rf"\d{{3}}-\d{{2}}-\d{{4}}{_ENDS}",
    "phone": rf"(?:{_NORTH_AMERICAN_PHONE}|{_INTERNATIONAL_PHONE})(?!\d)",
}
NUMBERS = ("bank_account", "card", "national_id", "phone")

STRUCTURED_PII_PATTERN = f"{_STARTS}(?:{'|'.join(PATTERNS.values())})"
_WORD = r"\p{Lu}(?:'(?=\p{Lu}))?[\p{L}\p{M}]++(?:-\p{Lu}[\p{L}\p{M}]++)*+(?!\d)"
_WORD_STARTS = r"(?=\p{Lu})(?<![\p{L}\p{M}\d])"
# Candidate mentions: structured PII or any capitalised word.
CANDIDATE_PATTERN = f"{STRUCTURED_PII_PATTERN}|{_WORD_STARTS}{_WORD}"

_TITLE = "|".join(title for titles in TITLES.values() for title in titles)
_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_PARTICLES = f"(?:(?:{'|'.join(PARTICLES)}) ){{0,2}}"
_NEXT_WORD = rf"(?:\p{{Lu}}\. ?){{0,3}}{_PARTICLES}{_WORD}"
_TITLES = rf"(?:(?:(?:{_TITLE})\.?|(?:{_TITLE.upper()})\.) ){{1,3}}+"
# Capitalisation carries no signal in all-caps text, so an all-caps name must span a whole run of capitalised words.
_FULL_NAME = (
    rf"{_WORD_STARTS}(?:{_TITLES}{_NEXT_WORD}(?: {_NEXT_WORD})?|(?:(?:{_GIVEN}) ){{1,2}}{_NEXT_WORD})"
    rf"|(?m:^(?:(?:{_GIVEN.upper()}) ){{1,2}}{_NEXT_WORD}$)"
)
_CAPITALISED_RUN = rf"{_WORD_STARTS}[\p{{L}}\p{{M}}'-]++(?:(?:\. ?| ){_PARTICLES}\p{{Lu}}[\p{{L}}\p{{M}}\d'-]*+)++"


def extract_full_names(text: Column) -> Column:
    """Extract names that start with a title or known given name, searching only runs of capitalised words."""
    runs = regexp_extract_all(text, lit(_CAPITALISED_RUN), 0)
    return regexp_extract_all(array_join(runs, "\n"), lit(_FULL_NAME), 0)


def extract_name_words(name: Column) -> Column:
    """Extract the words of a full name, excluding titles, initials and particles."""
    return regexp_extract_all(regexp_replace(name, f"^{_TITLES}", ""), lit(_WORD), 0)


def infer_gender_from_title(name: Column) -> Column:
    """Return the gender indicated by a full name's titles, or null if there is none."""
    titles = regexp_extract(name, f"^{_TITLES}", 0)
    patterns = {
        gender: f"(?iu)(?:{'|'.join(TITLES[gender])})[. ]"
        for gender in ENDINGS_BY_GENDER
    }
    return coalesce(
        *(when(titles.rlike(pattern), gender) for gender, pattern in patterns.items())
    )


def classify_mention(mention: Column) -> Column:
    """Return the mention's entity type: the first matching key of ``PATTERNS``, or ``name`` by default."""
    kinds = (
        when(mention.rlike(rf"^(?:{pattern})\z"), kind)
        for kind, pattern in PATTERNS.items()
    )
    return coalesce(*kinds, lit("name"))


def normalise_mention(mention: Column, kind: Column) -> Column:
    """Return the canonical form: digits without the country code for numeric types, otherwise lowercase text."""
    digits = regexp_replace(mention, rf"{_COUNTRY_CODE}|\D", "")
    return when(kind.isin(*NUMBERS), digits).otherwise(lower(mention))


def extract_layout(mention: Column, kind: Column) -> Column:
    """Return the mention's format template: ``#`` per digit for numeric types, otherwise an ``A``/``a`` case mask."""
    national_layout = regexp_replace(
        regexp_replace(mention, _COUNTRY_CODE, ""), r"\d", "#"
    )
    letters = regexp_replace(mention, r"\p{M}", "")
    case_layout = regexp_replace(
        regexp_replace(letters, r"\P{Lu}", "a"), r"\p{Lu}", "A"
    )
    number_layout = concat(regexp_extract(mention, _COUNTRY_CODE, 0), national_layout)
    return when(kind.isin(*NUMBERS), number_layout).otherwise(case_layout)


def apply_layout(value: Column, layout: Column, kind: Column) -> Column:
    """Format a value using a mention's layout. Letters past the end of the layout take its last character's case."""
    characters = split(value, "")
    cases = split(rpad(layout, length(value), right(layout, lit(1))), "")
    number = zip_with(
        split(layout, "#"),
        characters,
        lambda separator, digit: concat_ws("", separator, digit),
    )
    cased = zip_with(
        characters,
        cases,
        lambda char, case: when(case == "A", upper(char)).otherwise(char),
    )
    return array_join(when(kind.isin(*NUMBERS), number).otherwise(cased), "")


def extract_shape(value: Column, kind: Column) -> Column:
    """Mask the identifying characters of a value with placeholders.

    Digits become ``#`` and letters become their script's ``ALPHABETS`` key (Latin for unlisted scripts). Two- and
    three-digit IP octets become ``T`` and ``H``. Punctuation, top-level domains, gendered suffixes and the first
    digit of a card number are preserved. A card's check digit is dropped.
    """

    def mask_before_suffix(suffix: Column) -> Column:
        prefix = left(value, length(value) - length(suffix))
        scripts = {
            rf"\p{{Is{alphabet.script}}}": placeholder
            for placeholder, alphabet in ALPHABETS.items()
        }
        for pattern, placeholder in {
            r"\p{M}": "",
            **scripts,
            r"[\p{L}&&[^A-Z]]": "L",
            r"\d": "#",
        }.items():
            prefix = regexp_replace(prefix, pattern, placeholder)
        return concat(prefix, suffix)

    tld = regexp_extract(value, r"\.[^.]+$", 0)
    gendered_suffix = regexp_extract(
        value, f"(?<=...)(?:{'|'.join(GENDERED_ENDINGS)})$", 0
    )
    octets = regexp_replace(
        regexp_replace(regexp_replace(value, r"\d{3}", "H"), r"\d{2}", "T"), r"\d", "#"
    )
    return (
        when(kind == "ip_address", octets)
        .when(kind == "card", rpad(left(value, lit(1)), length(value) - 1, "#"))
        .otherwise(
            let(
                when(kind == "email", tld).otherwise(gendered_suffix),
                mask_before_suffix,
            )
        )
    )


def with_gendered_ending(shape: Column, gender: Column) -> Column:
    """Apply the suffix for ``gender`` to a name's shape, unless its original suffix was preserved."""
    shapes = []
    for gender_key, suffixes in ENDINGS_BY_GENDER.items():
        result = shape
        for placeholder, suffix in suffixes.items():
            result = regexp_replace(
                result,
                rf"({placeholder}{{2}}){placeholder}{{0,{len(suffix)}}}\z",
                f"$1{suffix}",
            )
        shapes.append(when(gender == gender_key, result))
    return coalesce(*shapes, shape)
