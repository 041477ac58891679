"""Personal data in texts: patterns propose spans, checksums confirm them, context weighs the rest.

E-mail addresses, IP addresses, card numbers and international phone numbers are certain once their
own checks pass.  Weaker kinds (bank accounts, cards of fewer digits, phone numbers without a country
code) start from a low score that a passed checksum and telling words nearby raise; those that reach
``MIN_SCORE`` are added.  Offsets count code points, with the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudstar.llm.texts import text_slices

MIN_SCORE = 0.6
CONTEXT_CHARS = 40
"""How far before and after a span its context reaches."""

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs and the look-behind keep long runs of digits from being tried again at every digit.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Characters of an account number by country.
ACCOUNT_LENGTHS = {c[:2]: int(c[2:]) for c in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
    "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 "
    "LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 "
    "PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 "
    "YE30"
).split()}
LOCAL_PHONE = re.compile(r"(?<![0-9+().-])(?<![0-9][ ])\(?0?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![ .-]?[0-9])")

BASE_KINDS = ["email", "ip", "card", "phone"]
#: Words that make a kind likelier when they stand near a span.
CONTEXT = {
    "account": re.compile(r"\b(?:iban|bank|account|konto|compte|cuenta)\b", re.IGNORECASE),
    "short_card": re.compile(r"\b(?:card|credit|visa|amex|karte|carte|tarjeta)\b", re.IGNORECASE),
    "local_phone": re.compile(r"\b(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b", re.IGNORECASE),
}

Span = tuple[str, int, int]


def luhn_valid(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97_valid(account: str) -> bool:
    """Whether an international bank account number leaves 1 when divided by 97."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def find_emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from their @ so that long words cost no repeated attempts."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def find_certain(text: str) -> list[Span]:
    """Spans of the four kinds that a pattern and its own check settle."""
    spans = list(find_emails(text))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in DIGIT_RUN.finditer(text):
        if 16 <= len(digits := digits_of(m[0])) <= 19 and luhn_valid(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(digits_of(m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def find_accounts(text: str) -> Iterator[tuple[int, int]]:
    """What looks like account numbers, without the capitals or digits that follow one of its country's length."""
    at = 0
    while m := ACCOUNT.search(text, at):
        start, at = m.span()
        ends = [k for k in range(start, at) if text[k] != " "]
        length = ACCOUNT_LENGTHS.get(m[0][:2], len(ends))
        if length < len(ends) and text[ends[length - 1] + 1] == " ":
            at = ends[length - 1] + 1
        yield start, at


def find_likely(text: str, taken: list[Span]) -> Iterator[Span]:
    """Weaker kinds whose checksum and context give them at least ``MIN_SCORE``."""
    covered = bytearray(len(text))
    for _, start, end in taken:
        covered[start:end] = b"\1" * (end - start)
    proposals = [
        ("account", find_accounts(text), 0.3, lambda s: 15 <= len(s) <= 34 and mod97_valid(s)),
        ("short_card", (m.span() for m in DIGIT_RUN.finditer(text)), 0.1, lambda s: 13 <= len(s) <= 15 and luhn_valid(s)),
        ("local_phone", (m.span() for m in LOCAL_PHONE.finditer(text)), 0.3, None),
    ]
    for kind, places, score, checksum in proposals:
        for start, end in places:
            if any(covered[start:end]):
                continue
            near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
            confirmed = checksum is None or checksum(re.sub("[ -]", "", text[start:end]))
            if confirmed and score + 0.4 * (checksum is not None) + 0.4 * bool(CONTEXT[kind].search(near)) >= MIN_SCORE:
                covered[start:end] = b"\1" * (end - start)
                yield kind, start, end


def find_spans(text: str) -> list[Span]:
    """All spans of a text, the certain kinds first, each kind by position."""
    certain = find_certain(text)
    return certain + list(find_likely(text, certain))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The personal data of every text: ``id`` and ``spans``, an array of (kind, start, end).

    One row comes out for each row of ``docs``, repeated rows and null ids included; other columns
    are left behind, whatever their names.  A null or empty text has an empty array.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t)] for t in texts]
            yield pa.RecordBatch.from_pydict({"id": part.column("id"), "spans": pa.array(spans, pa.list_(span))})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(find, f"id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts of the certain kinds, their digest, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    certain = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("id").alias("doc_id"),
        *map(count, BASE_KINDS),
        F.sha2(joined(certain), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
