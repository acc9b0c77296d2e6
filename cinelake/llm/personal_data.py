"""Personal data in texts, also where it is written so that a plain pattern misses it.

Four kinds are found: e-mail addresses, IPv4 addresses, payment card numbers (by their check
digit) and phone numbers in international form.  They are looked for twice: in the text as it
is, and in the text after a chain of rewriting steps has undone common disguises: look-alike
letters and digits, invisible characters, spelled-out digits, "at" and "dot" as words or in
brackets.  Each step remembers what it replaced, so a find leads back to the characters of the
text that it came from.

A span counts code points from 0 and its end is exclusive.  Null and empty texts hold nothing.
Texts are read whole, whatever their length; repeated rows and null keys give the same as any
other row.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.sources.landing import read_landed

KINDS = ["email", "ip", "card", "phone"]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9]\.[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    """Addresses from left to right; each reaches back from its @ as far as it can."""
    free = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield "email", start, m.end()
            free = m.end()


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find(text: str) -> list[Span]:
    """The plainly written identifiers of a text, by kind and start."""
    found = list(_emails(text)) if "@" in text else []
    for m in _IP.finditer(text) if _DOTTED.search(text) else []:
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() > 12:
            digits = _NO_DIGIT.sub("", m.group())
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NO_DIGIT.sub("", m.group())) <= 15:
                found.append(("phone", *m.span()))
    return found


# Rewriting steps ------------------------------------------------------------------

#: Letters of other scripts that look like these Latin ones.
LOOKALIKES = {
    "АВЕЅІЈКМНОРСТУХаеѕіјорсух": "ABESIJKMHOPCTYXaesijopcyx",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧονα": "ABEZHIKMNOPTYXova",
}
#: Spaces, hyphens and other marks that look like the ASCII one.
MARKS = {" ": "       ", "-": "‐‑‒–−", ".": "․。"}
#: Number words, 0 to 9, in English, German, French and Spanish.
NUMBER_WORDS = [
    "zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve",
]
#: Words for @ and for the dot in these languages.
AT_WORDS, DOT_WORDS = "at|arroba|arobase|klammeraffe", "dot|punkt|point|punto"
#: Endings of addresses; where nothing but words marks an address, it must have one of them.
ENDINGS = "com|org|net|edu|gov|info|biz|io|co|dev|app|ai|me|eu|uk|us|ca|au|de|at|ch|fr|be|es|mx|ar|it|nl|pl|ru"


def _lookalikes() -> dict[int, str]:
    """Every character that stands for one in ASCII, styled letters and the digits of all scripts included."""
    table = {ord(a): b for own, latin in LOOKALIKES.items() for a, b in zip(own, latin)}
    table |= {ord(c): mark for mark, others in MARKS.items() for c in others}
    for code in (*range(0x660, 0x3000), *range(0xFE50, 0xFFF0), *range(0x1D400, 0x1D800)):
        char = chr(code)
        plain = unicodedata.normalize("NFKC", char)
        if (value := unicodedata.decimal(char, None)) is not None:
            plain = str(value)
        if len(plain) == 1 and "!" <= plain <= "~":
            table.setdefault(code, plain)
    return table


_LOOKALIKES = _lookalikes()
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"
_INVISIBLE_RUN = re.compile(f"[{_INVISIBLE}]+")
_UNUSUAL = frozenset([*map(chr, _LOOKALIKES), *_INVISIBLE])

# The patterns below are for texts in small letters.
_DIGIT_OF = {word: str(d) for words in NUMBER_WORDS for d, word in enumerate(words.split())}
_NUMBER = "|".join(sorted(_DIGIT_OF, key=len, reverse=True))
_GAP = r"[\s_-]"
_DOT = rf"{_GAP}(?:{DOT_WORDS}){_GAP}"
_LATER_NUMBER = re.compile(rf"[ ,_-](?:{_NUMBER})\b")
_NUMBER_PART = re.compile(rf"{_NUMBER}|{DOT_WORDS}")
_SPELLED = re.compile(rf"\b(?:plus\s+)?(?:{_NUMBER})(?:(?:[ ,-]{{1,2}}|{_DOT})(?:{_NUMBER}))+\b")
_BRACKETED = re.compile(rf"[\[({{<]\s?(?:(@|{AT_WORDS})|(?:\.|{DOT_WORDS}))\s?[\])}}>]\s?(?=\w)")
_BETWEEN_DIGITS = re.compile(rf"(?<=[0-9]){_DOT}(?=[0-9])")
_SPOKEN_AT = re.compile(
    rf"{_GAP}(?:{AT_WORDS}){_GAP}(?=[a-z0-9]+(?:(?:\.|{_DOT})[a-z0-9]+)*?{_DOT}(?:{ENDINGS})\b)"
    rf"|(?<=[a-z0-9]) ?@ ?(?=[a-z0-9-]+(?:\.[a-z0-9-]+)*\.(?:{ENDINGS})\b)")
_SPOKEN_DOT = re.compile(rf"{_DOT}(?=[a-z0-9])")
_LAST_LABEL = re.compile(rf"(?:{ENDINGS})\b(?!{_DOT}(?:{ENDINGS})\b)")
_LABEL = re.compile(r"[a-z0-9.]+")
#: A number that was spelled out is taken for a phone number if it has so many digits, and so many different ones.
_SPELLED_PHONE, _DIFFERENT_DIGITS = 9, 3
#: How far a spoken address reaches back from its "at".
_SPOKEN_LOCAL = 80


class Rewriting:
    """One step's output and the way back from its places to those of its input."""

    def __init__(self, text: str, edits: list[tuple[int, int, str]]):
        parts, at, size = [], 0, 0
        self._edits: list[tuple[int, int, int, int]] = []  # start and end in the output, then in the input
        for start, end, new in edits:
            size += start - at
            self._edits.append((size, size + len(new), start, end))
            parts += [text[at:start], new]
            at, size = end, size + len(new)
        self.text = "".join([*parts, text[at:]])
        self._starts = [e[0] for e in self._edits]

    def _source(self, place: int) -> tuple[int, int]:
        """The characters that the one at ``place`` came from."""
        k = bisect_right(self._starts, place) - 1
        if k < 0:
            return place, place + 1
        _, end, source, source_end = self._edits[k]
        return (source, source_end) if place < end else (place - end + source_end, place - end + source_end + 1)

    def back(self, start: int, end: int) -> tuple[int, int]:
        return self._source(start)[0], self._source(end - 1)[1]


Edits = list[tuple[int, int, str]]


def _digits(text: str) -> Edits:
    """Spelled digits as digits; a long number is written as a phone number."""
    edits: Edits = []
    for m in _SPELLED.finditer(text) if _LATER_NUMBER.search(text) else []:
        digits = "".join(_DIGIT_OF.get(part, ".") for part in _NUMBER_PART.findall(m.group().removeprefix("plus")))
        long = digits.isdigit() and len(digits) >= _SPELLED_PHONE and len(set(digits)) >= _DIFFERENT_DIGITS
        edits.append((*m.span(), "+" * (long or m.group().startswith("plus")) + digits))
    return edits


def _signs(text: str) -> Edits:
    """Bracketed signs between words, and the word for a dot between digits."""
    edits = []
    for m in _BRACKETED.finditer(text):
        start = m.start() - text[max(m.start() - 1, 0) : m.start()].isspace()
        edits.append((start, m.end(), "@" if m.group(1) else "."))
    if any(word in text for word in DOT_WORDS.split("|")):
        edits += [(*m.span(), ".") for m in _BETWEEN_DIGITS.finditer(text)]
    return sorted(edits)


def _addresses(text: str) -> Edits:
    """Addresses whose signs are words or stand apart; they must end in a known ending."""
    edits: Edits = []
    free = 0
    if "@" not in text and not any(word in text for word in DOT_WORDS.split("|")):
        return edits
    for at in _SPOKEN_AT.finditer(text):
        if at.start() < free:
            continue
        before, end = [], at.start()
        for dot in reversed(list(_SPOKEN_DOT.finditer(text, max(free, end - _SPOKEN_LOCAL), end))):
            if not _LABEL.fullmatch(text, dot.end(), end):
                break
            before.append((*dot.span(), "."))
            end = dot.start()
        edits += [*reversed(before), (*at.span(), "@")]
        free = at.end()
        while label := _LABEL.match(text, free):
            free = label.end()
            dot = _SPOKEN_DOT.match(text, free)
            if not dot:
                break
            edits.append((*dot.span(), "."))
            free = dot.end()
            if last := _LAST_LABEL.match(text, free):
                free = last.end()
                break
    return edits


def _small_letters(text: str) -> str:
    """The text in small letters, each at its own place."""
    small = text.lower()
    return small if len(small) == len(text) else "".join(s if len(s := c.lower()) == 1 else c for c in text)


_STEPS: list[Callable[[str], Edits]] = [_digits, _signs, _addresses]


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """What shows once disguises are undone and reaches beyond the ``plain`` spans of its kind."""
    now, steps = text, []
    if not text.isascii() and not _UNUSUAL.isdisjoint(text):
        now = text.translate(_LOOKALIKES)
        steps.append(Rewriting(now, [(*m.span(), "") for m in _INVISIBLE_RUN.finditer(now)]))
        now = steps[0].text
    for step in _STEPS:
        if edits := step(_small_letters(now)):
            steps.append(Rewriting(now, edits))
            now = steps[-1].text
    found = []
    for kind, start, end in find(now) if steps else []:
        for step in reversed(steps):
            start, end = step.back(start, end)
        if not any(k == kind and s <= start and end <= e for k, s, e in plain):
            found.append((kind, start, end))
    return found


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))


@F.arrow_udf(T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("disguised", T.BooleanType()),
])))
def personal_data(texts: pa.Array) -> pa.Array:
    """The spans of each text, by kind (in the order of KINDS) and start."""
    found = []
    for value in texts:
        text = value.as_py() or ""
        plain = find(text)
        spans = [(*s, False) for s in plain] + [(*s, True) for s in find_disguised(text, plain)]
        spans.sort(key=lambda s: (KINDS.index(s[0]), *s[1:]))
        found.append([dict(zip(("kind", "start", "end", "disguised"), s)) for s in spans])
    return pa.array(found, _SPANS)


def redacted(text: Column, spans: Column) -> Column:
    """The text with the name of its kind in angle brackets where a span was; spans that overlap become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))

    def replace(so_far: Column, span: Column) -> Column:
        between = F.substring(text, (so_far["at"] + 1).cast("int"), (span["start"] - so_far["at"]).cast("int"))
        label = F.concat(so_far["done"], between, F.lit("<"), span["kind"], F.lit(">"))
        done = F.when(span["start"] < so_far["at"], so_far["done"]).otherwise(label)
        return F.struct(done.alias("done"), F.greatest(so_far["at"], span["end"]).alias("at"))

    def finish(so_far: Column) -> Column:
        return F.concat(so_far["done"], F.substring(text, (so_far["at"] + 1).cast("int"), F.length(text)))

    return F.aggregate(ordered, start, replace, finish)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every row of the documents table.

    ``n_email`` to ``n_phone`` and ``base_sha256`` tell of what is plainly written; ``spans``
    holds that and what was disguised, which ``n_disguised`` counts.
    """
    documents = read_landed(spark, folder, "documents", ["doc_id", "text"])
    found = documents.select("doc_id", personal_data("text").alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_joined(plain), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["disguised"])).cast("long").alias("n_disguised"),
    )
