"""String column functions: subject keys, numbers in labels, first-match edits, header names."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions with Unicode classes: ``\s`` then also matches
# tab, new line and no-break space.
WHITESPACE_RUN = r"(?U)\s+"


def normalize_email(col: Column | str) -> Column:
    """Subject key: Unicode lower-case, white space trimmed and collapsed; empty is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    squished = F.trim(F.regexp_replace(c, WHITESPACE_RUN, " "))
    return F.nullif(F.lower(squished), F.lit(""))


def parse_number(col: Column | str) -> Column:
    """First number inside a string, as a double: ``T3_WL`` gives 3, ``neq_07`` gives 7."""
    c = F.col(col) if isinstance(col, str) else col
    found = F.regexp_extract(c, r"[-+]?[0-9]*\.?[0-9]+", 0)
    return F.nullif(found, F.lit("")).try_cast("double")


def replace_first(col: Column | str, pattern: str, replacement: str) -> Column:
    """Replace only the first match of ``pattern`` (``regexp_replace`` replaces all)."""
    c = F.col(col) if isinstance(col, str) else col
    escaped = replacement.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(c, rf"(?s)^(.*?)(?:{pattern})(.*)$", rf"$1{escaped}$2")


def remove_first(col: Column | str, pattern: str) -> Column:
    return replace_first(col, pattern, "")


def title_case(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.initcap(c)


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Every letter with diacritics and the ASCII letter it decomposes to."""
    source, target = [], []
    for code in range(0xC0, 0x10000):
        char = chr(code)
        base = unicodedata.normalize("NFD", char)[0]
        if base != char and base.isascii() and base.isalpha():
            source.append(char)
            target.append(base)
    return "".join(source), "".join(target)


def strip_accents(col: Column | str) -> Column:
    """Letters keep their base letter; combining marks of decomposed text are dropped."""
    c = F.col(col) if isinstance(col, str) else col
    source, target = _accent_table()
    return F.translate(F.regexp_replace(c, r"\p{M}+", ""), source, target)


def clean_name(col: Column | str) -> Column:
    """ASCII snake_case header: accents and quotes removed, ``%`` and ``#`` spelled out,
    camelCase split, other characters collapsed to ``_``, leading digit prefixed by ``x``.
    A header with nothing left becomes ``x``. De-duplication is done per table by the caller."""
    c = strip_accents(col)
    c = F.regexp_replace(c, r"[\"'`‘’“”]", "")
    c = F.regexp_replace(c, "%", " percent ")
    c = F.regexp_replace(c, "#", " number ")
    c = F.regexp_replace(c, r"([a-z0-9])([A-Z])", "$1_$2")
    c = F.lower(c)
    c = F.regexp_replace(c, r"[^a-z0-9]+", "_")
    c = F.regexp_replace(c, r"^_+|_+$", "")
    c = F.when(c.rlike(r"^[0-9]"), F.concat(F.lit("x"), c)).otherwise(c)
    return F.when(c == "", F.lit("x")).otherwise(c)


def clean_name_py(name: str) -> str:
    """The same rule for one name in Python, used to rename columns of a read file."""
    text = "".join(ch for ch in unicodedata.normalize("NFD", name) if not unicodedata.combining(ch))
    for quote in "\"'`‘’“”":
        text = text.replace(quote, "")
    text = text.replace("%", " percent ").replace("#", " number ")
    out = []
    for i, ch in enumerate(text):
        if i and ch.isupper() and ch.isascii() and (text[i - 1].islower() or text[i - 1].isdigit()) \
                and text[i - 1].isascii():
            out.append("_")
        out.append(ch)
    text = "".join(out).lower()
    cleaned = []
    for ch in text:
        if ("a" <= ch <= "z") or ("0" <= ch <= "9"):
            cleaned.append(ch)
        elif not cleaned or cleaned[-1] != "_":
            cleaned.append("_")
    text = "".join(cleaned).strip("_")
    if text[:1].isdigit():
        text = "x" + text
    return text or "x"


def unique_names(names: list[str]) -> list[str]:
    """Give a name that is taken the first free suffix of ``_2``, ``_3`` and so on; suffixed names are taken too."""
    result: dict[str, None] = {}
    for name in names:
        free, k = name, 1
        while free in result:
            k += 1
            free = f"{name}_{k}"
        result[free] = None
    return list(result)


def unique_names_in_order(names: Column) -> Column:
    """The rule of ``unique_names`` for an array column."""
    def add(taken: Column, name: Column) -> Column:
        suffixed = F.transform(F.sequence(F.lit(2), F.size(taken) + 2), lambda k: F.concat(name, F.lit("_"), k.cast("string")))
        free = F.filter(F.concat(F.array(name), suffixed), lambda n: ~F.array_contains(taken, n))
        return F.concat(taken, F.array(F.element_at(free, 1)))
    return F.aggregate(names, F.array().cast("array<string>"), add)
