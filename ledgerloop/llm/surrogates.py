"""Personal data replaced by surrogates of the same type and format.

Each detected value is mapped by a keyed permutation of all values of its format: digits become
digits, vowels vowels, letters stay in their script and case, punctuation stays. So the same value
gets the same surrogate in every document (coreference), two values never get the same one
(distinctness), and neither needs a table of values or a shuffle. Given names map to given names of
the same gender and script; other names that would land on one are permuted again until they don't,
which is the check that keeps the mapping free of collisions.

Results for odd input: a null text stays null and has no values; equal texts get equal results.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloop.llm.tables import read_documents

#: Given names by gender and script: they show where a full name stands, and each is replaced by another of its list.
GIVEN_NAMES = {
    ("f", "latin"): """
Abigail Aisha Alexandra Alice Amanda Amelia Amy Ana Andrea Angela Anita Anna Anne Annette Barbara Beatrice Bettina Betty Birgit Brenda Camille Carla
Carmen Carol Caroline Catherine Charlotte Christina Christine Claire Clara Claudia Cynthia Deborah Diana Donna Dorothy Elena Elizabeth Ellen Emilia Emily
Emma Eva Fatima Francesca Giulia Gloria Grace Greta Hannah Heather Heidi Helen Helga Ines Ingrid Irene Isabel Isabelle Jane Jennifer Jessica Joan Judith
Julia Julie Karen Karin Katharina Katherine Kathleen Laura Lena Linda Lisa Lucie Lucy Manuela Margaret Maria Marie Martha Martina Mary Megan Melissa Michelle
Monica Monika Nancy Natalie Nicole Nina Olivia Pamela Patricia Paula Petra Priya Rachel Rebecca Renate Rosa Ruth Sabine Samantha Sandra Sarah Sharon
Sofia Sophie Stefanie Stephanie Susan Susanne Teresa Theresa Ursula Valentina Victoria Virginia Yuki""".split(),
    ("m", "latin"): """
Aaron Adam Adrian Ahmed Alan Albert Alejandro Alex Alexander Alfred Ali Amit Andreas Andrew Anthony Antoine Antonio Arthur Benjamin Bernard Bernd Brandon
Brian Bruce Carl Carlos Charles Christian Christoph Christopher Daniel David Dennis Diego Dieter Dirk Donald Douglas Edward Eric Erik Ernst Ethan Eugene Felix
Fernando Florian Francis Francisco Frank Franz Fred Frederick Gabriel Gary George Gerald Gerhard Giovanni Gregory Günter Hans Harold Harry Heinrich Henri Henry
Hiroshi Howard Ian Jack Jacob Jacques James Jan Jason Javier Jean Jeffrey Jeremy Joachim Johann Johannes John Jonas Jonathan Jorge Joseph Joshua José Juan
Julian Jürgen Karl Keith Kenneth Kevin Klaus Larry Lawrence Leon Leonard Louis Luca Lucas Luis Lukas Manuel Marc Marco Marcus Mario Markus Martin Matthew
Matthias Maximilian Michael Miguel Mohammed Nathan Nicholas Nicolas Noah Norbert Oliver Omar Oscar Pablo Patrick Paul Pedro Peter Philip Philippe Pierre Rafael Rajesh
Ralph Raymond Richard Robert Roberto Roger Roland Ronald Ryan Samuel Scott Sebastian Simon Stefan Stephen Steven Sven Thomas Timothy Tobias Tom Tyler Uwe Victor
Vincent Walter Wei Werner William Wolfgang Yves""".split(),
    ("f", "cyrillic"): "Александра Анастасия Анна Вера Виктория Галина Дарья Екатерина Елена Ирина Людмила Мария Наталья Нина Оксана Ольга Софья Татьяна Юлия".split(),
    ("m", "cyrillic"): """Александр Алексей Андрей Антон Артём Борис Василий Виктор Владимир Георгий Дмитрий Евгений Иван Игорь Кирилл Константин Максим Михаил
Никита Николай Олег Павел Пётр Роман Сергей Степан Юрий""".split(),
}
#: Capitalised words that may follow a name but belong to none.
NO_NAMES = set("A An And As At But By For From He Her His I If In It My No Not Of On Or She So That The Their They This To We What When Who You Der Die Das Ein Er Es Sie Und Le La Les Il Elle Et El Los Las Un Una Y В И На Он Она".split())
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sra|г-н|г-жа"
LISTED = {name: names for names in GIVEN_NAMES.values() for name in names}
NAME = r"[^\W\d_a-zà-ÿа-я][^\W\d_A-ZÀ-ÞА-Я]+"
#: Calling codes of countries, so that a number without separators can be told from its code.
CODE = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
DATE = r"(?:\d{4}[ .-]\d\d?[ .-]\d\d?|\d\d?[ .-]\d\d?[ .-]\d{4})(?!\d)"
#: Words before a phone number.
CALL = "phone|telephone|tel|call|mobile|cell|fax|whatsapp|telefon|handy|mobil|téléphone|portable|teléfono|móvil|тел|телефон"
#: Patterns by type; the group "value" is replaced. The first type that claims a place keeps it.
PATTERNS = {
    "secret": re.compile(r"[=:]\s*[\"']?(?P<value>(?=[^\W_]*\d)[A-Za-z0-9_+/-]{20,})"),
    "email": re.compile(r"(?P<value>(?<![\w.+-])[\w.+-]+@(?:[\w-]+\.)+)[A-Za-z]{2,}"),
    "ip": re.compile(r"(?<![\d.])(?P<value>\d{1,3}(?:\.\d{1,3}){3})(?![\d.]*\d)"),
    "iban": re.compile(r"\b(?P<value>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
    "card": re.compile(
        r"(?<![\d.+-])(?P<value>\d{13,19})(?!\d)"
        r"|(?<![\d.+-])(?<!\d )(?P<grouped>(?:2[2-7]|[3-6]\d)\d\d(?P<gap>[ -])(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{6}(?P=gap)\d{4,5}))(?![ -]?\d)"
    ),
    # A series of numbers looks much like a phone number, so something must tell: a calling code, an area code in
    # brackets, a leading zero, dashes or dots as in North America, or a word before it. Ten digits without
    # separators count if they fit a North American number.
    "phone": re.compile(
        r"(?<![\w.])\+\d{1,3}[ .-]?(?P<value>(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]\d{2,4}){2,4})(?![ .-]?\d)"
        rf"|(?<![\w.])(?:\+|00){CODE}[ -]?(?P<international>\d(?:[ -]?\d){{6,11}})(?![\d.])"
        r"|(?<![\w.])(?P<area>\((?:0\d{1,4}|\d{3})\)[ .-]?(?=\d(?:[ .-]?\d){6})\d{2,8}(?:[ .-]\d{2,4}){0,3})(?![ .-]?\d)"
        rf"|(?<![\w.+-])(?!{DATE})(?P<trunk>(?=\d(?:[ .-]?\d){{8,11}}(?!\d))0[1-9]\d{{0,3}}(?:[ .-]\d{{2,8}}){{1,4}})(?![ .-]?\d)"
        r"|(?<![\w.+-])(?P<dashed>[2-9]\d\d(?P<mark>[.-])\d{3}(?P=mark)\d{4})(?![\w.-]?\d)"
        rf"|\b(?i:{CALL})\b[^\d\n+(]{{0,12}}(?!{DATE})(?P<told>(?=\d(?:[ .-]?\d){{6}})\d{{2,4}}(?:[ .-]\d{{2,8}}){{1,4}})(?![ .-]?\d)"
        r"|(?<![\w.+-])(?P<national>0[1-9]\d{8,10}|[2-9]\d\d[2-9]\d{6})(?![\w.]\d|\w)"
    ),
    "name": re.compile(rf"\b(?=[A-ZÀ-ÞА-Яг])(?:(?:{TITLES})\.?[ ](?P<value>{NAME}(?:[ -]{NAME}){{0,2}})|(?P<full>(?:{'|'.join(sorted(LISTED))})(?:[ ][^\W\d_a-zа-я]\.)?[ ]{NAME}(?:-{NAME})?))"),
}
#: A character sequence that every match of the type contains; looking for it first is much faster.
NEEDED = {"email": re.compile("@"), "ip": re.compile(r"\d\.\d"), "iban": re.compile(r"[A-Z]{2}\d\d"), "card": re.compile(r"\d[ -]?\d[ -]?\d[ -]?\d"), "phone": re.compile(r"\d[ .)-]|\d{7}")}


def _shuffled(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of range(size): a Feistel network, walked until it is back in the range."""
    half = max((size - 1).bit_length() + 1, 2) // 2
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in b"abcdef":
            mixed = blake2b(right.to_bytes(half // 8 + 1, "big") + bytes([turn]), key=key, digest_size=min(half // 8 + 1, 64)).digest()
            left, right = right, left ^ (int.from_bytes(mixed, "big") & mask)
        value = left << half | right
        if value < size:
            return value


@lru_cache(10_000)
def _alphabet(c: str) -> str:
    """The characters that may stand for this one: same kind, script and case."""
    if c in "0123456789":
        return "0123456789"
    for letters in ("aeiou", "bcdfghjklmnpqrstvwxyz"):
        if c.lower() in letters:
            return letters if c.islower() else letters.upper()
    if not c.isalpha():
        return c
    block, kind = ord(c) & ~63, unicodedata.category(c)
    return "".join(x for x in map(chr, range(block, block + 64)) if unicodedata.category(x) == kind)


def _replaced(value: str, alphabets: list[str], key: bytes) -> str:
    number, size = 0, 1
    for c, letters in zip(value, alphabets, strict=True):
        number, size = number * len(letters) + letters.index(c), size * len(letters)
    number = _shuffled(number, size, key) if size > 1 else 0
    out = []
    for letters in reversed(alphabets):
        number, k = divmod(number, len(letters))
        out.append(letters[k])
    return "".join(reversed(out))


def _check_97(account: str, country: str) -> int:
    """The check number of an international bank account number."""
    return 98 - int("".join(str(int(c, 36)) for c in f"{account}{country}00")) % 97


def _check_10(digits: str) -> int:
    """The check digit of a card number without it."""
    return -sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _is_account(value: str) -> bool:
    plain = value.replace(" ", "")
    return 15 <= len(plain) <= 34 and int(plain[2:4]) == _check_97(plain[4:], plain[:2])


def _is_card(value: str) -> bool:
    digits = re.sub(r"\D", "", value)
    return int(digits[-1]) == _check_10(digits[:-1])


def _in_format(plain: str, value: str) -> str:
    """The characters of ``plain`` in the places of the letters and digits of ``value``."""
    rest = iter(plain)
    return "".join(next(rest) if c.isalnum() else c for c in value)


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The stand-in for a value. Case and separators don't matter for which one it is."""
    if kind == "name":
        return re.sub(r"[^ -]+", lambda m: _name(m[0], key), value)
    if kind == "ip" and all(int(x) < 256 for x in value.split(".")):
        number = _shuffled(int.from_bytes(map(int, value.split(".")), "big"), 1 << 32, key)
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind == "iban":
        country, account = value[:2], value[4:].replace(" ", "")
        account = _replaced(account, ["0123456789" if c.isdigit() else "ABCDEFGHIJKLMNOPQRSTUVWXYZ" for c in account], key)
        return _in_format(f"{country}{_check_97(account, country):02}{account}", value)
    if kind == "card":  # as far from its check digit as before: valid numbers stay valid, different ones different
        digits = re.sub(r"\D", "", value)
        body = _replaced(digits[:-1], ["0123456789"] * (len(digits) - 1), key)
        return _in_format(f"{body}{(_check_10(body) + int(digits[-1]) - _check_10(digits[:-1])) % 10}", value)
    plain = value.lower() if kind == "email" else value
    hexadecimal = kind == "secret" and next((x for x in ("0123456789abcdef", "0123456789ABCDEF") if set(value) <= set(x)), None)
    kept = [i for i, c in enumerate(plain) if c.isalnum()]
    new = _replaced("".join(plain[i] for i in kept), [hexadecimal or _alphabet(plain[i]) for i in kept], key)
    out = list(value)
    for i, c in zip(kept, new, strict=True):
        out[i] = c.upper() if value[i].isupper() else c
    return "".join(out)


def _name(name: str, key: bytes) -> str:
    if name in LISTED:
        names = LISTED[name]
        return names[_shuffled(names.index(name), len(names), key)]
    while True:
        name = _replaced(name, [_alphabet(c) for c in name], key)
        if name not in LISTED:
            return name


def find(text: str) -> Iterator[tuple[str, int, int]]:
    """(type, begin, end) of each value, in text order and without overlaps."""
    taken: list[tuple[int, int, str]] = []
    for kind, pattern in PATTERNS.items():
        if kind in NEEDED and not NEEDED[kind].search(text):
            continue
        for m in pattern.finditer(text):
            begin, end = m.span(m.lastgroup)
            if kind == "iban" and not _is_account(m[0]) or m.lastgroup == "grouped" and not _is_card(m["grouped"]):
                continue
            if not any(a < end and begin < b for a, b, _ in taken):
                taken.append((begin, end, kind))
    # Names also stand alone, before or after the place that shows that they are names.
    names = {part for a, b, kind in taken if kind == "name" for part in re.findall(NAME, text[a:b])} - NO_NAMES
    if names:
        held = sorted(taken)
        for m in re.finditer(rf"\b{NAME}\b", text):
            if m[0] in names:
                k = bisect(held, (m.start(), len(text) + 1))
                if (k == 0 or held[k - 1][1] <= m.start()) and (k == len(held) or held[k][0] >= m.end()):
                    taken.append((*m.span(), "name"))
    return ((kind, a, b) for a, b, kind in sorted(taken))


def replace(text: Column, key: str) -> Column:
    """The text with surrogates, and the type and place (in the new text) of each."""
    secret = blake2b(key.encode()).digest()

    def one(text: str | None) -> tuple[str | None, list[str], list[int], list[int]]:
        parts, at, size, kinds, begins, ends = [], 0, 0, [], [], []
        for kind, a, b in find(text or ""):
            new = surrogate(kind, text[a:b], secret)
            parts += [text[at:a], new]
            size += a - at
            kinds.append(kind)
            begins.append(size)
            size += len(new)
            ends.append(size)
            at = b
        return "".join([*parts, text[at:]]) if parts else text, kinds, begins, ends

    def column(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(t) for t in texts], columns=["text", "kinds", "begins", "ends"])

    return F.pandas_udf(column, "text string, kinds array<string>, begins array<int>, ends array<int>")(text)


def document_surrogates(spark: SparkSession, tables_dir: str, key: str = "replace this key in production") -> DataFrame:
    """Every document's text with surrogates for personal data, and what was replaced where."""
    found = read_documents(spark, tables_dir).select("doc_id", replace(F.col("text"), key).alias("found"))
    return found.select("doc_id", "found.text", F.size("found.kinds").cast("long").alias("n_values"), "found.kinds", "found.begins", "found.ends")
