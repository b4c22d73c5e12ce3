"""String and array column helpers built from Spark's built-in expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VOWELS = "aeiouAEIOU"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def text_counts(col, needle: str) -> dict[str, Column]:
    """Length, occurrences and 0-based position of ``needle`` (-1 if absent), vowel count, distinct vowels
    present and the sum of the digits."""
    c = _c(col)
    digits = F.regexp_extract_all(c, F.lit("[0-9]"), 0)
    return {
        "length": F.length(c),
        "occurrences": F.regexp_count(c, F.lit(_quote(needle))),
        "position": F.instr(c, needle) - 1,
        "vowels": F.regexp_count(c, F.lit(f"[{VOWELS}]")),
        "vowels_present": F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(c), F.lit("[aeiou]"), 0))),
        "digit_sum": F.aggregate(digits, F.lit(0), lambda s, d: s + d.cast("int")),
    }


def _quote(s: str) -> str:
    import re
    return re.escape(s)


def text_rewrite(col) -> dict[str, Column]:
    """Vowels removed, upper-cased, case swapped, repeated twice, code points shifted by one, abbreviated
    to initials."""
    c = _c(col)
    chars = F.split(c, "")
    swapped = F.concat_ws("", F.transform(chars, lambda ch: F.when(ch == F.upper(ch), F.lower(ch)).otherwise(F.upper(ch))))
    return {
        "no_vowels": F.regexp_replace(c, f"[{VOWELS}]", ""),
        "upper": F.upper(c),
        "swapped": swapped,
        "repeated": F.repeat(c, 2),
        "shifted": F.concat_ws("", F.transform(chars, lambda ch: F.chr(F.ascii(ch) + 1))),
        "initials": F.concat_ws("", F.transform(F.filter(F.split(c, " "), lambda w: w != ""),
                                                lambda w: F.upper(F.substring(w, 1, 1)))),
    }


def text_flags(col, alphabet: str = "abcdefghijklmnopqrstuvwxyz") -> dict[str, Column]:
    """Vowel at both ends, palindrome, letters in order, contains every letter of ``alphabet``, three
    consecutive double letters."""
    c = F.lower(_c(col))
    letters = F.regexp_extract_all(c, F.lit("[a-z]"), 0)
    return {
        "vowel_ends": c.rlike("^[aeiou].*[aeiou]$|^[aeiou]$"),
        "palindrome": F.regexp_replace(c, "[^a-z0-9]", "") == F.reverse(F.regexp_replace(c, "[^a-z0-9]", "")),
        "letters_in_order": letters == F.array_sort(letters),
        "pangram": F.size(F.array_except(F.split(F.lit(alphabet), ""), letters)) == 0,
        "three_doubles": c.rlike(r"(.)\1(.)\2(.)\3"),
    }


def text_compare(a, b, by_counts: bool = True) -> dict[str, Column]:
    """Reversal test, shared characters and anagram test (by letter counts, or by letter sets)."""
    x, y = F.lower(_c(a)), F.lower(_c(b))
    xs, ys = F.split(x, ""), F.split(y, "")
    anagram = (F.array_sort(xs) == F.array_sort(ys)) if by_counts else (
        F.array_sort(F.array_distinct(xs)) == F.array_sort(F.array_distinct(ys)))
    return {"reversed": x == F.reverse(y), "shared": F.array_sort(F.array_intersect(xs, ys)), "anagram": anagram}


def char_histogram(col) -> Column:
    """Map from each character to its count."""
    chars = F.split(_c(col), "")
    return F.map_from_entries(F.transform(F.array_sort(F.array_distinct(chars)),
                                          lambda ch: F.struct(ch, F.size(F.filter(chars, lambda x: x == ch)))))


def chunks(col, width: int) -> Column:
    """Fixed-width pieces of a string."""
    return F.regexp_extract_all(_c(col), F.lit(f".{{1,{width}}}"), 0)


def array_stats(col) -> dict[str, Column]:
    """Sum, count of odd values, longest string representation (the last wins ties)."""
    c = _c(col)
    longest = F.aggregate(c, F.lit(""), lambda acc, v: F.when(F.length(v.cast("string")) >= F.length(acc),
                                                              v.cast("string")).otherwise(acc))
    return {"sum": F.aggregate(c, F.lit(0).cast("double"), lambda s, v: s + v),
            "odd": F.size(F.filter(c, lambda v: v % 2 != 0)), "longest": longest}


def to_sparse(col) -> Column:
    """Non-zero (index, value) pairs of an array, 0-based, in order."""
    return F.filter(F.transform(_c(col), lambda v, i: F.struct(i.alias("index"), v.alias("value"))),
                    lambda e: e["value"] != 0)
