"""Text cleaning expressions.

Every function here takes and returns a ``Column`` and is built only from
Spark's own string functions, so it runs inside whole-stage code generation
on the executors and never ships rows to Python.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precomposed Korean syllables, which decompose by arithmetic, and the last character with a decomposition.
_HANGUL = (0xAC00, 0xD7A4)
_LAST_DECOMPOSED = 0x2FA1D


def as_col(col: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(col) if isinstance(col, str) else col


def _fold(ch: str) -> str:
    decomposed = unicodedata.normalize("NFKD", ch)
    return "".join(c for c in decomposed if not unicodedata.combining(c))


@lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, str, tuple[tuple[str, str], ...]]:
    """Derive the fold tables from ``unicodedata`` (NFKD minus marks).

    Returns the ``translate`` source and target strings for characters that
    fold to one character, the characters that fold to nothing, and the
    (character, replacement) pairs that fold to several characters.
    """
    src, dst, gone, multi = [], [], [], []
    for cp in range(0x80, _LAST_DECOMPOSED + 1):
        if not (0xD800 <= cp < 0xE000 or _HANGUL[0] <= cp < _HANGUL[1]):
            ch = chr(cp)
            if unicodedata.combining(ch):
                continue
            folded = _fold(ch)
            if folded == ch:
                continue
            if len(folded) == 1:
                src.append(ch)
                dst.append(folded)
            elif folded == "":
                gone.append(ch)
            else:
                multi.append((ch, folded))
    return "".join(src), "".join(dst), "".join(gone), tuple(multi)


def fold_accents(col: Column) -> Column:
    """Compatibility-decompose and drop combining marks (NFKD without marks).

    Spark has no Unicode normalisation function, so every character that folds
    to one other goes through one ``translate``. Those that expand to several
    (ligatures, fractions, Korean syllables) are replaced character by
    character, only in values that contain one.  Marks that arrive already
    decomposed are removed by ``\\p{M}``.
    """
    col = as_col(col)
    src, dst, gone, multi = _fold_tables()
    out = F.translate(col, src + gone, dst)
    chars, texts = zip(*multi, strict=True)
    expansions = F.map_from_arrays(*(F.split(F.lit("\x00".join(x)), "\x00") for x in (chars, texts)))
    by_char = F.array_join(F.transform(F.split(out, ""), lambda c: F.coalesce(F.element_at(expansions, c), _syllable_parts(c), c)), "")
    expands = (F.translate(out, "".join(chars), "") != out) | out.rlike(r"[\x{AC00}-\x{D7A3}]")
    return F.regexp_replace(F.when(expands, by_char).otherwise(out), r"\p{M}", "")


def _syllable_parts(char: Column) -> Column:
    """The two or three letters of a precomposed Korean syllable; null for any other character."""
    place = F.ascii(char) - _HANGUL[0]
    letter = lambda code: F.decode(F.unhex(F.hex(code.cast("long"))), "UTF-16BE")
    last = F.when(place % 28 > 0, letter(0x11A7 + place % 28)).otherwise("")
    parts = F.concat(letter(0x1100 + F.floor(place / 588)), letter(0x1161 + F.floor(place % 588 / 28)), last)
    return F.when((place >= 0) & (place < _HANGUL[1] - _HANGUL[0]), parts)


# The white-space characters that trimming removes (Python's ``str.isspace``).
WS_CHARS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def trim_ws(col: Column) -> Column:
    """Strip leading and trailing white space, tabs and no-break spaces included."""
    col = as_col(col)
    return F.btrim(col, F.lit(WS_CHARS))


def blank_to_null(col: Column) -> Column:
    """Trimmed text, with empty text as null."""
    col = as_col(col)
    t = trim_ws(col)
    return F.when(t != "", t)


def normalize_text(col: Column) -> Column:
    """Fold accents and case: NFKD, drop combining marks, lower-case, trim.

    Null stays null.  Composed and decomposed spellings of a word give the
    same result, and ``ª``/``º`` become ``a``/``o``.
    """
    col = as_col(col)
    return trim_ws(F.lower(fold_accents(col)))


def strip_wrapping_quotes(col: Column) -> Column:
    """Remove one pair of matching ``'`` or ``"`` around the whole value."""
    col = as_col(col)
    return F.regexp_replace(col, r"(?s)^(['\"])(.*)\1$", "$2")


def scrub_text(col: Column) -> Column:
    """Clean raw variety names of quotes, markup and escape debris.

    In order: trim; remove one wrapping pair of quotes; delete short tags
    (``<...>`` up to 30 characters) and ``</\\\\>`` debris; turn backslashes
    before a quote into the quote; trim again; empty becomes null.
    """
    col = as_col(col)
    s = trim_ws(col)
    s = F.regexp_replace(s, r"(?s)^(['\"])(.*)\1$", "$2")
    s = F.regexp_replace(s, r"<[^>]{0,30}>", "")
    s = F.regexp_replace(s, r"</\\+>", "")
    s = F.regexp_replace(s, r"\\+'", "'")
    return blank_to_null(s)


# Whole-value spelling corrections for variety names written without accents.
SPELLING_FIXES = {
    "Alocasia": "Alocásia",
    "Amarilis": "Amarílis",
    "Aralia": "Arália",
    "Bicuiba": "Bicuíba",
    "Bromelia": "Bromélia",
    "Cainga": "Caingá",
    "Catuaba": "Catuába",
    "Croton": "Cróton",
    "Euforbia": "Eufórbia",
    "Gipsofila": "Gipsófila",
    "Guaraiuva": "Guaraiúva",
    "Magnolia": "Magnólia",
    "Orquidea": "Orquídea",
    "OrquÍdea": "Orquídea",
    "Peperomia": "Peperômia",
    "Pera": "Pêra",
}


def correct_spelling(col: Column, mapping: dict[str, str] | None = None) -> Column:
    """Replace the whole value, case-sensitively, when it is a key of ``mapping``."""
    col = as_col(col)
    mapping = SPELLING_FIXES if mapping is None else mapping
    if not mapping:
        return col
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, col), col)


def split_alias(col: Column) -> tuple[Column, Column]:
    """Split ``MAIN / ALIAS`` at the first slash into two cleaned parts.

    Both parts are trimmed and unquoted; an empty part is null, and a value
    without a slash has a null second part.
    """
    col = as_col(col)
    parts = F.split(col, "/", 2)
    first = blank_to_null(strip_wrapping_quotes(trim_ws(F.get(parts, 0))))
    second = blank_to_null(strip_wrapping_quotes(trim_ws(F.get(parts, 1))))
    return first, second


# Keywords that mark a variety maintainer as a public institution.
PUBLIC_SECTOR_KEYWORDS = (
    "EMBRAPA",
    "UNIVERSIDADE",
    "INSTITUTO",
    "EPAGRI",
    "PESAGRO",
    "IAPAR",
    "SECRETARIA",
    "FACULDADE",
)


def classify_sector(col: Column, keywords: tuple[str, ...] = PUBLIC_SECTOR_KEYWORDS) -> Column:
    """``Nulo`` for null, ``Público`` when a keyword appears, else ``Privado``.

    The name is upper-cased and accent-folded first, so neither case nor
    accents affect the keywords.
    """
    col = as_col(col)
    folded = F.upper(fold_accents(col))
    pattern = "|".join(keywords)
    return (
        F.when(col.isNull(), F.lit("Nulo"))
        .when(folded.rlike(pattern), F.lit("Público"))
        .otherwise(F.lit("Privado"))
    )


def status_match(col: Column, fragment: str) -> Column:
    """Case-insensitive substring test (``ILIKE %fragment%``); null stays null."""
    col = as_col(col)
    return F.upper(col).contains(fragment.upper())
