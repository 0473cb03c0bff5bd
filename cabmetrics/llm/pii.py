"""Surrogates for personal data and secrets.

Detected entities are replaced by invented ones of the same kind: an email
stays an email with its top-level domain, a phone number keeps its country
code and punctuation, a card number its length, network digit and validity, a
name its title, script and capitals.  Known given names turn into others of
the same gender.  Names are found after a title; the same names elsewhere in that
text are replaced too.

A surrogate depends only on the entity and the key, so the same person or
account reads the same in every document.  Replacement is a keyed permutation
of the strings of one format, so two entities never share a surrogate;
``checked`` makes sure of that over a corpus.  Where a permuted given name happens
to be a known one, it is permuted again, as known ones are targets of their own.

Replacing is one projection per row; no texts are compared or moved.  Missing
texts stay missing and texts without entities stay as they are.  Long texts are
read whole, and an entity may be as long as its text.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections import defaultdict
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.plans.output import persist_table

FEMALE_NAMES = (
    "Anna", "Maria", "Emma", "Laura", "Julia", "Sarah", "Lisa", "Sofia",
    "Clara", "Alice", "Elena", "Marie", "Jane", "Mary", "Lucia", "Carmen",
)
MALE_NAMES = (
    "John", "James", "Peter", "Thomas", "Michael", "David", "Paul", "Daniel",
    "Martin", "Lucas", "Carlos", "Pierre", "Hans", "Robert", "Juan", "Louis",
)

TITLE = r"(?:Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Señor|Señora|Господин|Госпожа)\.? "
#: What counts as an entity, by kind; the first kind that matches at a place wins.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "access_key": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "hex_secret": r"\b(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})\b",
    "secret": r"\b(?:ghp|gho|github_pat|sk|pk|xox[abp])[_-][A-Za-z0-9_-]{16,}",
    # North American numbers have ten digits after the country code; others have eight or more in all and end before an IP address.
    "phone": r"(?:\+1[ .-]?|(?<![\d+]))\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)"
    r"|\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}[ .-]?\(?\d{1,4}\)?(?:(?: (?!\d{1,3}(?:\.\d{1,3}){3}(?!\d))|[.-])?\d{2,4}){1,4}(?!\d)",
    "national_id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "name": rf"\b{TITLE}" r"\p{Lu}[\p{Ll}'’]+(?:[ -]\p{Lu}[\p{Ll}'’]+){0,2}",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: A name without the "'s" of a possessive.
NAME_WORD = r"\p{Lu}(?:\p{Ll}+(?:['’]\p{Ll}{2,})?|['’]\p{Ll}{2,})"

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Characters trade places only within these, so words stay pronounceable and in their script.
NAME_LETTERS = (
    "aeiou", "AEIOU", "bcdfghjklmnpqrstvwxyz", "BCDFGHJKLMNPQRSTVWXYZ", "àáâãäåèéêëìíîïòóôõöùúûü", "ÀÁÂÃÄÅÈÉÊËÌÍÎÏÒÓÔÕÖÙÚÛÜ",
    "аеиоуыэюя", "АЕИОУЭЮЯ", "бвгджзклмнпрстфхцчшщ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
)


#: Letters with consecutive code points, from which on they are kept as a range instead of one by one.
RANGE = 256


@lru_cache(maxsize=None)
def other_letters(listed: tuple[str, ...], kinds: str) -> tuple[tuple[str, ...], tuple[tuple[int, int], ...]]:
    """The characters outside the alphabets ``listed`` whose Unicode category starts with one of ``kinds``.

    They come by script and category as alphabets and, for large scripts, as ranges: first code point and size.
    """
    known, first, groups, ranges = set("".join(listed)), tuple(kinds.split()), defaultdict(list), []
    for code in range(0x110000):
        c = chr(code)
        kind = unicodedata.category(c)
        if kind.startswith(first) and c not in known:
            groups[unicodedata.name(c, "").split(" ")[0].split("-")[0], kind].append(code)
    alphabets = []
    for codes in groups.values():
        rest = ""
        for run in np.split(np.array(codes), np.flatnonzero(np.diff(codes) > 1) + 1):
            if len(run) >= RANGE:
                ranges.append((int(run[0]), len(run)))
            else:
                rest += "".join(map(chr, run))
        alphabets.append(rest)
    # Scripts of one character share an alphabet.
    shared = "".join(a for a in alphabets if len(a) == 1)
    return (*(a for a in alphabets if len(a) > 1), shared), tuple(ranges)


def _number(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def _moved(letter: Column, shift: Column, alphabets: Column, ranges: Column) -> Column:
    """``letter`` moved on within the one of ``alphabets`` or ``ranges`` that holds it, if any."""
    own = F.get(F.filter(alphabets, lambda a: F.instr(a, letter) > 0), F.lit(0))
    place = F.pmod(F.instr(own, letter) - 1 + shift, F.length(own)) + 1
    code = F.ascii(letter)
    span = F.get(F.filter(ranges, lambda r: code.between(r["first"], r["first"] + r["size"] - 1)), F.lit(0))
    new = F.hex((span["first"] + F.pmod(code - span["first"] + shift, span["size"])).cast("long"))
    return F.coalesce(
        F.substring(own, place.cast("int"), F.lit(1)), F.decode(F.unhex(F.lpad(new, 8, "0")), "UTF-32"), letter
    )


def _traded(letter: Column, shift: Column, alphabets: tuple[str, ...], others: tuple[Column, Column] | None = None) -> Column:
    """``letter`` moved on by ``shift`` places within its alphabet, also one of ``others``; the rest stay."""
    out = letter
    if others is not None:
        out = F.when(F.ascii(letter) > 127, _moved(letter, shift, *others)).otherwise(letter)
    for alphabet in alphabets:
        at = F.instr(F.lit(alphabet), letter)
        out = F.when(at > 0, F.substring(F.lit(alphabet), (F.pmod(at - 1 + shift, F.lit(len(alphabet))) + 1).cast("int"), F.lit(1))).otherwise(out)
    return out


def permuted(value: Column, key: str, alphabets: tuple[str, ...], kinds: str = "") -> Column:
    """A keyed permutation of the strings with the same pattern of alphabets.

    Characters of the Unicode categories ``kinds`` outside ``alphabets`` move within their script.

    Every character moves by an amount drawn from those before it, then, on the
    way back, from those after it.  Each pass can be undone, so no two strings meet.
    """

    others = None
    if kinds:
        listed, ranges = other_letters(alphabets, kinds)
        spans = F.from_json(F.lit(json.dumps([{"first": first, "size": size} for first, size in ranges])), "array<struct<first: int, size: int>>")
        others = F.split(F.lit("\n".join(listed)), "\n"), spans

    def one_pass(letters: Column, salt: str) -> Column:
        return F.aggregate(
            letters,
            F.struct(F.lit(salt).alias("seen"), F.array().cast("array<string>").alias("out")),
            lambda s, c: F.struct(
                F.sha2(F.concat(s["seen"], c), 256).alias("seen"),
                F.array_append(s["out"], _traded(c, _number(F.sha2(s["seen"], 256)), alphabets, others)).alias("out"),
            ),
            lambda s: F.reverse(s["out"]),
        )

    letters = F.split(value, "")
    return F.array_join(one_pass(one_pass(letters, f"{key}/there"), f"{key}/back"), "")


def _ip(value: Column, key: str) -> Column:
    """A keyed permutation of the IPv4 addresses: four rounds that mix one half into the other."""
    octets = F.split(value, r"\.").cast("array<int>")
    halves = F.struct(
        (F.get(octets, F.lit(0)) * 256 + F.get(octets, F.lit(1))).alias("a"),
        (F.get(octets, F.lit(2)) * 256 + F.get(octets, F.lit(3))).alias("b"),
    )
    mixed = F.aggregate(
        F.array(*map(F.lit, range(4))),
        halves,
        lambda s, i: F.struct(
            s["b"].alias("a"),
            s["a"].bitwiseXOR((_number(F.sha2(F.concat_ws("/", F.lit(key), i, s["b"]), 256)) % 65536).cast("int")).alias("b"),
        ),
        lambda s: F.concat_ws(".", F.floor(s["a"] / 256), s["a"] % 256, F.floor(s["b"] / 256), s["b"] % 256),
    )
    return mixed


def _luhn(body: Column) -> Column:
    """Sum of the digits of ``body`` weighted as for a check digit to its right, modulo 10."""
    digits = F.reverse(F.split(F.regexp_replace(body, r"\D", ""), "")).cast("array<int>")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, (2 * d) % 10 + F.floor(d / 5)).otherwise(d).cast("int"))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10


def _card(value: Column, key: str) -> Column:
    """Digits between the first and the last are permuted; the last keeps its distance from the valid one."""
    body = F.substring(value, F.lit(1), F.length(value) - 1)
    new = F.concat(F.substring(value, 1, 1), permuted(F.substring(body, F.lit(2), F.length(body)), key, (DIGITS,)))
    last = F.pmod(F.substring(value, -1, 1).cast("int") + _luhn(body) - _luhn(new), F.lit(10))
    return F.concat(new, last.cast("string"))


def _name(value: Column, key: str) -> Column:
    """The title stays; each name is permuted, known given names among those of their gender."""
    known = F.array(*map(F.lit, FEMALE_NAMES + MALE_NAMES))

    def one(word: Column) -> Column:
        other = word
        for names in (FEMALE_NAMES, MALE_NAMES):
            # In an order that depends on the key, each name turns into the next one.
            own = F.array(*map(F.lit, sorted(names, key=lambda name: hashlib.sha256(f"{key}/{name}".encode()).digest())))
            other = F.when(
                F.array_contains(own, word), F.get(own, (F.array_position(own, word) % len(names)).cast("int"))
            ).otherwise(other)
        new = permuted(word, key, NAME_LETTERS, "Lu Ll")
        new = F.when(F.array_contains(known, new), permuted(new, key, NAME_LETTERS, "Lu Ll")).otherwise(new)
        return F.when(F.array_contains(known, word), other).otherwise(new)

    title = F.regexp_extract(value, f"^{TITLE}", 0)
    parts = F.regexp_extract_all(F.substring(value, F.length(title) + 1, F.length(value)), F.lit(rf"{NAME_WORD}|['’]s(?!\p{{L}})|\p{{L}}+|[^\p{{L}}]"), F.lit(0))
    return F.concat(title, F.array_join(F.transform(parts, lambda w: F.when(w.rlike(r"^\p{L}"), one(w)).otherwise(w)), ""))


def _around(value: Column, kept: str, change) -> Column:
    """Keep what ``kept`` matches at the start and change the rest."""
    head = F.regexp_extract(value, kept, 0)
    return F.concat(head, change(F.substring(value, F.length(head) + 1, F.length(value))))


def kind_of(value: Column) -> Column:
    """The kind of a detected entity."""
    return F.coalesce(*[F.when(value.rlike(f"^(?:{p})$"), F.lit(kind)) for kind, p in PATTERNS.items()], F.when(value.rlike(rf"^{NAME_WORD}(?:[ -]{NAME_WORD})*+$"), F.lit("name")), F.lit("secret"))


def surrogate(value: Column, kind: Column, key: str) -> Column:
    """The replacement of an entity under ``key``."""
    text = (DIGITS, LOWER, UPPER)
    domain = F.regexp_extract(value, r"\.[^.]+$", 0)
    name_at_host = F.substring(value, F.lit(1), F.length(value) - F.length(domain))
    return (
        F.when(kind == "email", F.concat(permuted(name_at_host, key, text, "L N"), domain))
        .when(kind == "ip", _ip(value, key))
        .when(kind == "iban", _around(value, "^[A-Z]{2}", lambda v: permuted(v, key, text)))
        .when(kind == "access_key", _around(value, "^[A-Z]{4}", lambda v: permuted(v, key, text)))
        .when(kind == "hex_secret", permuted(value, key, (DIGITS, "abcdef", "ABCDEF")))
        .when(kind == "phone", _around(value, r"^(?:\+\d{1,3}(?=[ .(-]))?", lambda v: permuted(v, key, (DIGITS,))))
        .when(kind == "national_id", permuted(value, key, (DIGITS,)))
        .when(kind == "card", _card(value, key))
        .when(kind == "name", _name(value, key))
        .otherwise(_around(value, "^[a-z_]+[_-]", lambda v: permuted(v, key, text)))
    )


def _wanted(text: Column) -> Column:
    """The pattern of a text's entities: any kind, and the names that follow a title in it wherever else they stand."""
    titled = F.array_join(F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0)), "\n")
    names = F.regexp_extract_all(F.regexp_replace(titled, f"(?m)^{TITLE}", ""), F.lit(NAME_WORD), F.lit(0))
    one = F.concat(F.lit("(?:"), F.array_join(F.array_distinct(names), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    again = F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}])"), one, F.lit("(?:[ -]"), one, F.lit(")*+"))
    return F.when(text.rlike(PATTERNS["name"]) & (F.size(names) > 0), again).otherwise(F.lit(ANY))


def entities(text: Column, key: str) -> Column:
    """The entities of a text in order, each with its ``kind``, ``value`` and ``surrogate``."""
    found = F.when(text.rlike(ANY), F.regexp_extract_all(text, _wanted(text), F.lit(0))).otherwise(F.array().cast("array<string>"))
    kinds = F.transform(found, lambda v: F.struct(kind_of(v).alias("kind"), v.alias("value")))
    return F.transform(
        kinds, lambda e: F.struct(e["kind"].alias("kind"), e["value"].alias("value"), surrogate(e["value"], e["kind"], key).alias("surrogate"))
    )


def replace_entities(documents: DataFrame, key: str, text: str = "text", found: str = "entities") -> DataFrame:
    """``documents`` with surrogates in ``text`` and the replaced entities in the new column ``found``."""
    if found in documents.columns:
        raise ValueError(f"documents already have a column {found!r}")
    between = F.split(F.col(text), _wanted(F.col(text)), -1)
    new = F.array_join(
        F.transform(between, lambda gap, i: F.concat(gap, F.coalesce(F.get(F.col(found), i)["surrogate"], F.lit("")))), ""
    )
    return documents.withColumn(found, entities(F.col(text), key)).withColumn(
        text, F.when(F.size(found) > 0, new).otherwise(F.col(text))
    )


class SurrogatesCollide(RuntimeError):
    """Two entities of a corpus have the same surrogate."""


def checked(replaced: DataFrame, found: str = "entities") -> DataFrame:
    """``replaced`` as written to the shared folder, after a check that no two entities share a surrogate."""
    stored = persist_table(replaced.sparkSession, replaced, "personal_data", "replaced")
    hit = collisions(stored, found).first()
    if hit:
        raise SurrogatesCollide(f"{hit['count']} values of kind {hit['kind']} have one surrogate")
    return stored


def collisions(replaced: DataFrame, found: str = "entities") -> DataFrame:
    """Surrogates that stand for more than one value of a kind: none, unless the permutation is broken."""
    return (
        replaced.select(F.explode(found).alias("e"))
        .select("e.*")
        .distinct()
        .groupBy("kind", "surrogate")
        .count()
        .filter("count > 1")
    )
