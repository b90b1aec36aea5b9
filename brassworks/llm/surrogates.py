"""Replacing personal data and secrets by made-up values of the same kind and format.

A value's replacement is computed from a secret key by a permutation of all values of its
format: digits stay digits, vowels vowels, capitals capitals, and letters stay in their
script. Different values therefore get different replacements and the same value the same one
in every document, also where its punctuation or case differs. Given names change places with
others of the same gender. A last check over the whole corpus finds replacements that someone
really has, and gives them another try.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from hashlib import blake2b
from secrets import token_bytes

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brassworks.llm.text import BROADCAST_IDS
from brassworks.session import cut_lineage

#: Common given names and forms of address, from which a person's gender is read.
WOMEN = ("Anna", "Maria", "Emma", "Laura", "Julia", "Sarah", "Alice", "Claire", "Camille", "Elena", "Lucia", "Carmen",
         "Sofia", "Ingrid", "Katharina", "Margaret", "Emily", "Grace", "Helen", "Nathalie")
MEN = ("James", "John", "Peter", "Thomas", "Michael", "David", "Daniel", "Pierre", "Antoine", "Julien", "Carlos", "Javier",
       "Miguel", "Pablo", "Hans", "Stefan", "Klaus", "Robert", "William", "George")
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora")

#: Letters that may take each other's place: vowels and consonants of a script.
LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "áàâäéèêëíîïóôöúûü", "ñçß", "αεηιουω", "βγδζθκλμνξπρστφχψ",
           "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ")
DIGITS, HEX = "0123456789", "0123456789abcdef"
#: First and last code points of letters that only change places with each other: Hebrew, Arabic,
#: Devanagari consonants, Hiragana, Katakana, ideographs, Hangul.
SCRIPTS = ((0x5D0, 0x5EA), (0x641, 0x64A), (0x915, 0x939), (0x3041, 0x3096), (0x30A1, 0x30FA), (0x4E00, 0x9FA5), (0xAC00, 0xD7A3))
_ALPHABET = {c: letters for letters in LETTERS for c in letters} | {c: DIGITS for c in DIGITS}
_ALPHABET |= {c.upper(): letters.upper() for letters in LETTERS for c in letters if len(c.upper()) == 1 and "ß" not in letters}
for _first, _last in SCRIPTS:
    _letters = "".join(map(chr, range(_first, _last + 1)))
    _ALPHABET |= dict.fromkeys(_letters, _letters)

#: Attempts after which a name, secret or e-mail address gets one more letter with each further one, as
#: all others of its length may be taken. Kinds of a fixed length keep what the last attempt gives.
SAME_LENGTH, LAST = 3, 12

_NAME = r"[^\W\d_]+(?:-[^\W\d_]+)?"
_COUNTRY = r"\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?"
#: Formats of phone numbers; numbers in pairs of digits have the same separator throughout.
PHONES = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}",  # (017) 555-7713, 612 345 678
    rf"(?:{_COUNTRY}|0)[1-9](?P<gap>[ .-]?)\d\d(?:(?P=gap)\d\d){{3}}",  # 06 12 34 56 78
    rf"(?:{_COUNTRY}|0)[1-9]\d{{1,3}}(?: ?/ ?|[ -])\d\d(?: \d\d){{2,3}}",  # 030 12 34 56 78
    rf"(?:{_COUNTRY})?[6-9]\d\d(?P<space>[ .-])\d\d(?:(?P=space)\d\d){{2}}",  # 612 34 56 78
    rf"(?:{_COUNTRY}|\(?0)[1-9]\d{{1,3}}\)?(?: ?/ ?|[ -])\d{{5,8}}",  # 030 1234567, 07911 123456
    rf"{_COUNTRY}\d{{7,12}}",  # +14155552671
)
SECRET_LABEL = "(?i:password|token|secret|api_key)"  # also after a prefix such as DB_
PATTERN = re.compile(
    r"""(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"""
    r"""|(?P<key>\b(?:AKIA|ASIA)[0-9A-Z]{16}\b)"""
    # A masked value is no secret, nor is a plain word in "my secret: patience".
    rf"""|(?P<secret>(?<![^\W_])(?!(?i:secret)\s*:\s*[^\W\d_]+[.,;!?]?(?:\s|$)){SECRET_LABEL}\s*[=:]\s*["']?(?=[^\s"']*[^\W_])[^\s"']{{6,}})"""
    r"""|(?P<address>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"""
    r"""|(?P<card>(?<![\w.])\d(?:[ -]?\d){12,18}(?![\w]))"""
    rf"""|(?P<phone>(?<![\w.])(?:{"|".join(PHONES)})(?!\w))"""
    rf"""|(?P<person>\b(?:(?:{"|".join(TITLES)})\.?\ +(?=[^\W\d_a-z]){_NAME}|(?:{"|".join(WOMEN + MEN)})\ +(?=[^\W\d_a-z]){_NAME})(?:\ +(?!(?:{"|".join(TITLES)})\b)(?=[A-ZÀ-ÝΑ-ΩА-Я]){_NAME})?)"""
)

#: What a text must hold to be searched at all: a digit, an at sign, a secret's label, a title or a given name.
WORTH_SEARCHING = rf"[0-9@]|{SECRET_LABEL}|\b(?:{'|'.join(TITLES + WOMEN + MEN)})\b"


def permute(text: str, key: bytes, kind: str, alphabets: Callable[[str], str | None] = _ALPHABET.get) -> str:
    """A keyed permutation of all texts that have the same alphabet at each place.

    Both halves are shifted in turn by what a keyed hash makes of the other one.
    """
    places = [i for i, c in enumerate(text) if alphabets(c)]
    sets = [alphabets(text[i]) for i in places]
    values = [letters.index(text[i]) for i, letters in zip(places, sets)]
    shape = "".join(c if alphabets(c) is None else alphabets(c)[0] for c in text)
    half = len(values) // 2
    for turn in range(6):
        change, other = (range(half), range(half, len(values))) if turn % 2 else (range(half, len(values)), range(half))
        seed = f"{kind}|{turn}|{shape}|{[values[i] for i in other]}".encode()
        for n, i in enumerate(change):
            if n % 8 == 0:
                stream = blake2b(seed + n.to_bytes(4), key=key, digest_size=64).digest()
            shift = int.from_bytes(stream[n % 8 * 8 : n % 8 * 8 + 8])
            values[i] = (values[i] + shift) % len(sets[i])
    out = list(text)
    for i, letters, value in zip(places, sets, values):
        out[i] = letters[value]
    return "".join(out)


def _check_digit(digits: str) -> int:
    doubled = [int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


@lru_cache(maxsize=8)
def _order(names: tuple[str, ...], key: bytes) -> tuple[str, ...]:
    return tuple(sorted(names, key=lambda name: blake2b(name.encode(), key=key).digest()))


def _is_capital_hex(value: str) -> bool:
    return value.isupper() and all(c in HEX.upper() for c in value)


def _core(kind: str, value: str) -> str:
    """The part of a value that names the person or thing, without format."""
    if kind in ("card", "phone"):
        return "".join(c for c in value if c in DIGITS)
    return value.lower() if kind == "email" or kind == "secret" and _is_capital_hex(value) else value


def replacement(kind: str, core: str, key: bytes, attempt: int = 0) -> str:
    """What stands for a value from now on; each ``attempt`` uses another permutation."""
    kind_key = f"{kind}{attempt}"
    longer = "x" * (attempt - SAME_LENGTH)
    if kind == "card":  # the issuer's digit stays, and the check digit is as right or wrong as it was
        body = core[0] + permute(core[1:-1], key, kind_key)
        return body + str((_check_digit(body) + int(core[-1]) - _check_digit(core[:-1])) % 10)
    if kind == "phone":  # country and area codes are long enough to be left out of the last seven
        return core[:-7] + permute(core[-7:], key, kind_key)
    if kind == "address":
        number = permute("".join(f"{int(part):02x}" for part in core.split(".")), key, kind_key, lambda c: HEX)
        return ".".join(str(int(number[i : i + 2], 16)) for i in range(0, 8, 2))
    if kind == "email":
        name, _, host = core.partition("@")
        first, dot, rest = host.partition(".")
        return f"{permute(name + longer, key, kind_key)}@{permute(first, key, kind_key) if '.' in rest else first}{dot}{rest}"
    if kind == "secret" and all(c in HEX for c in core):
        return permute(core + "0" * len(longer), key, kind_key, lambda c: HEX)
    for names in (WOMEN, MEN):
        if kind == "name" and core in names:
            order = _order(names, key)
            return order[(order.index(core) + 1 + attempt) % len(order)]
    return permute(core if kind == "key" else core + longer, key, kind_key)


def _parts(match: re.Match[str]) -> list[tuple[str, str]]:
    """A match in parts, with the kind of those that are replaced: a secret without its label, names one by one."""
    kind = match.lastgroup or ""
    if kind == "secret":
        label = re.match(r"""\w+\s*[=:]\s*["']?""", match[0])[0]
        return [("", label), ("secret", match[0][len(label) :])]
    if kind != "person":
        return [(kind, match[0])]
    return [("" if part.rstrip(".") in TITLES or part.isspace() else "name", part) for part in re.split(r"(\s+)", match[0])]


def _dressed(kind: str, value: str, new: str) -> str:
    """``new`` with the punctuation and capitals of ``value``."""
    if kind in ("card", "phone"):
        digits = iter(new)
        return "".join(next(digits) if c in DIGITS else c for c in value)
    if kind == "secret" and _is_capital_hex(value):
        return new.upper()
    if kind == "email" and len(new) == len(value):
        return "".join(c.upper() if old.isupper() else c for c, old in zip(new, value))
    return new


def _other_mentions(text: str, matches: list[re.Match[str]]) -> re.Pattern[str] | None:
    """Finds the names of the persons among ``matches`` where they stand alone, also with a genitive s."""
    names = Counter(value for match in matches if match.lastgroup == "person" for kind, value in _parts(match) if kind)
    alone = [name for name, seen in names.items() if len(name) > 1 and text.count(name) > seen]
    longest_first = "|".join(sorted(alone, key=lambda name: (-len(name), name)))
    return re.compile(rf"(?<![^\W_])(?:{longest_first})(?=s?(?![^\W_]))") if alone else None


def replace_all(text: str, key: bytes, exceptions: dict[tuple[str, str], int]) -> tuple[str, list[str]]:
    """``text`` with every value replaced, and the kinds of the values.

    A person's names are replaced everywhere in the text, so that all mentions stay linked.
    """
    kinds: list[str] = []

    def new(kind: str, value: str) -> str:
        core = _core(kind, value)
        return _dressed(kind, value, replacement(kind, core, key, exceptions.get((kind, core), 0))) if kind else value

    def mentioned(match: re.Match[str]) -> str:
        kinds.append("person")
        return new("name", match[0])

    matches = list(PATTERN.finditer(text))
    mention = _other_mentions(text, matches)
    out, end = [], 0
    for match in matches:
        between = text[end : match.start()]
        out.append(mention.sub(mentioned, between) if mention else between)
        kinds.append(match.lastgroup or "")
        out += [new(kind, value) for kind, value in _parts(match)]
        end = match.end()
    out.append(mention.sub(mentioned, text[end:]) if mention else text[end:])
    return "".join(out), kinds


def _searched(column: pa.Array) -> np.ndarray:
    return np.flatnonzero(pc.fill_null(pc.match_substring_regex(column, WORTH_SEARCHING), False).to_numpy(zero_copy_only=False))


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [
            (int(row), kind, _core(kind, value))
            for row in _searched(batch.column(1)) for match in PATTERN.finditer(batch.column(1)[row].as_py())
            for kind, value in _parts(match) if kind
        ]
        row, kind, value = zip(*dict.fromkeys(found)) if found else ((), (), ())
        ids = batch.column(0).take(pa.array(row, pa.int64()))
        yield pa.RecordBatch.from_arrays([ids, pa.array(kind, pa.string()), pa.array(value, pa.string())], ["doc_id", "kind", "value"])


def _tries(batches: Iterator[pa.RecordBatch], key: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        new = [replacement(kind, value, key, attempt) for kind, value, attempt in zip(*(c.to_pylist() for c in batch.columns))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(new, pa.string())], ["kind", "value", "attempt", "new"])


def colliding_values(values: DataFrame, key: bytes) -> DataFrame:
    """Values (``kind, value, attempt``) that need another attempt than the first.

    After it, no replacement equals a value of the corpus or another value's replacement, unless
    every one of a card's, phone's, access key's or network address's ``LAST`` attempts did. Listed
    given names are left out, as they change places on purpose, but no surname turns into one.
    """
    schema = "kind string, value string, attempt int, new string"
    listed = (F.col("kind") == "name") & F.col("value").isin(*WOMEN, *MEN)
    open_values = values.filter(~listed).select("kind", "value").distinct()
    names = values.sparkSession.createDataFrame([("name", name) for name in WOMEN + MEN], "kind string, value string")
    known = cut_lineage(open_values.union(names))
    state = known.filter(~listed).withColumn("attempt", F.lit(0))
    state = cut_lineage(state.mapInArrow(partial(_tries, key=key), schema))
    while True:
        real = state.join(known.select("kind", F.col("value").alias("new")), ["kind", "new"], "left_semi")
        shared = state.groupBy("kind", "new").agg(F.min(F.struct("attempt", "value")).alias("first"), F.count(F.lit(1)).alias("n"))
        later = state.join(shared.filter("n > 1"), ["kind", "new"]).filter("value <> first.value")
        again = real.select("kind", "value", "attempt").union(later.select("kind", "value", "attempt"))
        again = again.filter(F.col("attempt") < LAST).select("kind", "value").distinct()
        again = cut_lineage(again.withColumn("again", F.lit(1)))
        if again.isEmpty():
            return state.filter("attempt > 0").select("kind", "value", "attempt")
        marked = state.join(again, ["kind", "value"], "left")
        retried = marked.filter("again = 1").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        retried = retried.mapInArrow(partial(_tries, key=key), schema)
        state = cut_lineage(marked.filter("again is null").select("kind", "value", "attempt", "new").union(retried))


def _rewrite(batches: Iterator[pa.RecordBatch], key: bytes, exceptions: dict[tuple[str, str], int]) -> Iterator[pa.RecordBatch]:
    """``id, text[, exceptions]`` to ``doc_id, text, n_replaced, kinds``."""
    for batch in batches:
        texts = batch.column(1)
        rows = _searched(texts)
        own = batch.column(2) if batch.num_columns > 2 else None
        new, counts, kinds = [], np.zeros(len(texts), dtype=np.int64), [[] for _ in range(len(texts))]
        for row in rows:
            more = {(x["kind"], x["value"]): x["attempt"] for x in own[row].as_py() or ()} if own is not None else {}
            text, found = replace_all(texts[row].as_py(), key, exceptions | more if more else exceptions)
            new.append(text)
            counts[row], kinds[row] = len(found), sorted(set(found))
        mask = np.zeros(len(texts), dtype=bool)
        mask[rows] = True
        texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(new, texts.type)) if len(rows) else texts
        columns = [batch.column(0), texts, pa.array(counts), pa.array(kinds, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_replaced", "kinds"])


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Every document with its personal data replaced: ``doc_id, text, n_replaced, kinds``.

    Finds e-mail addresses, phone and card numbers, IP addresses, access keys, passwords and
    tokens, and persons named with a title or a common given name, with all other mentions of
    their names in the same text. Masked values such as ``********`` stay. Texts without any, null
    texts among them, are returned as they are, and so are repeated rows; an empty table gives an
    empty one. The replacements can't be traced back without
    ``key``; with the same key, reruns and other corpora agree.
    """
    plain = docs.select("doc_id", "text")
    values = cut_lineage(plain.mapInArrow(_values, "doc_id long, kind string, value string"))
    exceptions = cut_lineage(colliding_values(values, key))
    shipped: dict[tuple[str, str], int] = {}
    if exceptions.count() <= BROADCAST_IDS:
        shipped = {(x["kind"], x["value"]): x["attempt"] for x in exceptions.collect()}
    else:
        own = values.join(exceptions, ["kind", "value"]).groupBy("doc_id")
        plain = plain.join(own.agg(F.collect_set(F.struct("kind", "value", "attempt")).alias("exceptions")), "doc_id", "left")
    schema = "doc_id long, text string, n_replaced long, kinds array<string>"
    return plain.mapInArrow(partial(_rewrite, key=key, exceptions=shipped), schema)


def documents_without_personal_data(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """All documents with personal data and secrets replaced.

    Without a ``key`` a new one is drawn and forgotten, so that nobody can compute the replacements
    again. Give one to get the same replacements in several runs.
    """
    return replace_personal_data(spark.read.parquet(f"{folder}/documents.parquet"), key or token_bytes(32))
