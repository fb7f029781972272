"""Replace personal data and secrets in texts by surrogates of the same kind.

A surrogate is the entity's image under a keyed permutation of all values of its format:
digits stay digits, letters stay letters of the same script and case, card numbers keep a
valid check digit, and first names are exchanged within their gender and script. As
permutations, these cannot collide: different entities get different surrogates
everywhere, and equal entities get equal ones in all documents, without any shared table.
Each permutation is one cycle, so no entity is its own surrogate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b
from ipaddress import AddressValueError, IPv6Address

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.text_kernels import map_texts

DIGITS, HEX = "0123456789", "0123456789abcdef"
# Letters by script and sound; each is exchanged within its group.
LETTER_GROUPS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "аеиоуыэюя",
                 "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
# Common first names by script and gender.
FIRST_NAMES = (
    ("James", "Robert", "John", "Michael", "David", "William", "Richard", "Joseph", "Thomas", "Charles",
     "Christopher", "Daniel", "Matthew", "Anthony", "Steven", "Andrew", "Paul", "Joshua", "Kenneth", "Kevin",
     "Brian", "George", "Timothy", "Ronald", "Edward", "Jason", "Jeffrey", "Ryan", "Jacob", "Nicholas", "Gary",
     "Eric", "Jonathan", "Stephen", "Peter", "Hans", "Klaus", "Jürgen", "Wolfgang", "Stefan", "Pierre", "Jean",
     "Michel", "Philippe", "Carlos", "Miguel", "José", "Juan", "Javier", "Antonio"),
    ("Mary", "Patricia", "Jennifer", "Linda", "Elizabeth", "Barbara", "Susan", "Jessica", "Sarah", "Karen",
     "Lisa", "Nancy", "Sandra", "Ashley", "Emily", "Donna", "Michelle", "Carol", "Amanda", "Melissa", "Deborah",
     "Stephanie", "Rebecca", "Laura", "Helen", "Sharon", "Cynthia", "Kathleen", "Amy", "Anna", "Emma", "Maria",
     "Julia", "Alice", "Ingrid", "Claudia", "Sabine", "Monika", "Petra", "Camille", "Nathalie", "Isabelle",
     "Sophie", "Carmen", "Lucia", "Ana", "Isabel", "Pilar", "Rosa", "Elena"),
    ("Иван", "Дмитрий", "Сергей", "Андрей", "Алексей", "Николай", "Михаил", "Павел"),
    ("Анна", "Мария", "Елена", "Ольга", "Наталья", "Татьяна", "Ирина", "Светлана"),
)
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora")

SECRET_PIECE = 200  # longer secrets are exchanged in pieces of so many characters
# What stands before numbers that are no addresses of computers, or no phone numbers.
_VERSION = r"(?<![Vv]ersion )(?<![Rr]elease )(?<![Ss]ection )"
_PAGES = r"(?<![Pp]age )(?<![Pp]ages )(?<!pp\. )"
NAME_KINDS = ("titled", "surname", "first", "last")
_NAME = r"[^\W\d_a-zà-ÿа-яα-ω][^\W\d_]+"
# Also O'Brien and Smith-Jones.
_SURNAME = rf"(?:[^\W\d_a-zà-ÿа-яα-ω]['’])?{_NAME}(?:-{_NAME})*"
_FIRST = "|".join(name for names in FIRST_NAMES for name in names)
_CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
ENTITIES = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,5})"
    r"|(?P<secret>(?<!\w)AKIA[0-9A-Z]{16}(?!\w))"
    r"|(?<!\w)(?i:password|passwd|pwd|token|secret|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?"
    r"(?P<assigned>[^\s\"'<>]{6,})"
    r"|(?<!\w)(?i:bearer)\s(?P<bearer>[\w.~+/-]{16,}=*)"
    r"|(?P<ipv6>(?<![\w:.])(?=[0-9A-Fa-f]*:)(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:]))"
    rf"|(?P<ip>{_VERSION}(?<![\w.])(?:\d{{1,3}}\.){{3}}\d{{1,3}}(?!\w|\.\d))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    rf"|(?P<card>{_CARD})"
    rf"|(?P<phone>{_PAGES}(?<![\w(+])(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)|\d{{2,4}})[ .-]\d{{3,4}}[ .-]\d{{3,4}}(?![\w-])"
    r"|\+\d{8,15}(?!\w))"
    rf"|(?<!\w)(?:(?:{'|'.join(TITLES)})\.?\s(?:(?P<titled>{_FIRST})\s)?(?P<surname>{_SURNAME})"
    rf"|(?P<first>{_FIRST})\s(?P<last>{_SURNAME}))(?!\w)")
# A card number may have other numbers before it or after it.
_CARD_START = re.compile(r"(?<=[ -])\d{4}")
_CARD_RUN = re.compile(r"\d(?:[ -]?\d){12,18}(?![\w-])")
_CARD_END = re.compile(r"(?<=\d)(?![^ -])")
_MENTION = re.compile(rf"(?<!\w){_SURNAME}(?!\w)")
# A quick test that every text with an entity passes.
CANDIDATE = (r"[0-9]|@|::|(?i:bearer|passw|pwd|token|secret|api.?key)|\b(?:" + "|".join(TITLES)
             + r")\b|" + _FIRST)


@lru_cache(maxsize=100_000)
def _number(key: bytes, purpose: str, value: int, size: int) -> int:
    """A keyed pseudo-random number below ``size``."""
    width = (size.bit_length() + 7) // 8 + 8
    found = b""
    while len(found) < width:
        found += blake2b(f"{purpose}:{len(found)}:{value}".encode(), key=key).digest()
    return int.from_bytes(found[:width], "big") % size


def permute(value: int, size: int, key: bytes, purpose: str) -> int:
    """The image of ``value`` under a keyed permutation of ``range(size)``.

    A Feistel network shuffles the range, one keyed step is taken along the shuffled order,
    and the shuffle is undone: the permutation has no fixed point (for ``size`` above 1).
    """
    if size < 2:
        return value
    left = 1 << ((size.bit_length() + 1) // 2)
    right = -(-size // left)
    rounds = range(6)

    def shuffle(number: int, order, sign: int) -> int:
        while True:  # walk on until the number is back in range
            a, b = divmod(number, right)
            for k in order:
                if k % 2:
                    b = (b + sign * _number(key, f"{purpose}:{size}:{k}", a, right)) % right
                else:
                    a = (a + sign * _number(key, f"{purpose}:{size}:{k}", b, left)) % left
            number = a * right + b
            if number < size:
                return number

    # The step must have no common divisor with the size for the walk to be one cycle;
    # any step other than 0 leaves no number where it was.
    step = 1 + _number(key, f"{purpose}:step", size, size - 1)
    return shuffle((shuffle(value, rounds, 1) + step) % size, rounds[::-1], -1)


def _alphabets(text: str) -> list[str]:
    """The characters that may replace each character of ``text``; one if it stays."""
    found = []
    for char in text:
        groups = (DIGITS, *LETTER_GROUPS)
        group = next((g for g in groups if char.lower() in g), char)
        found.append(group if char in group else group.upper() if len(char.lower()) == 1 else char)
    return found


def substitute(text: str, key: bytes, purpose: str, alphabets: list[str] | None = None) -> str:
    """Exchange every character within its alphabet, all together by one permutation."""
    alphabets = alphabets or _alphabets(text)
    value, size = 0, 1
    for char, alphabet in zip(text, alphabets):
        value, size = value * len(alphabet) + alphabet.index(char), size * len(alphabet)
    value = permute(value, size, key, purpose + "".join(a[0] for a in alphabets))
    out = []
    for alphabet in reversed(alphabets):
        value, digit = divmod(value, len(alphabet))
        out.append(alphabet[digit])
    return "".join(reversed(out))


def _luhn(digits: str) -> int:
    """The check digit that belongs after ``digits``."""
    total = sum(sum(divmod(2 * int(d), 10)) if k % 2 == 0 else int(d)
                for k, d in enumerate(reversed(digits)))
    return -total % 10


def _fill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in order."""
    source = iter(digits)
    return "".join(next(source) if char in DIGITS else char for char in pattern)


def _digits(text: str) -> str:
    return "".join(char for char in text if char in DIGITS)


@dataclass(frozen=True)
class Surrogates:
    """Finds entities in a text and replaces them, by one secret key."""

    key: bytes

    def of(self, kind: str, text: str) -> str | None:
        """The surrogate of an entity; None if the text is no such entity after all."""
        if kind == "email":
            name, domain = text.rsplit("@", 1)
            host, top = domain.rsplit(".", 1)
            return (f"{substitute(name.lower(), self.key, 'mailbox')}"
                    f"@{substitute(host.lower(), self.key, 'domain')}.{top}")
        if kind == "ip":
            parts = [int(part) for part in text.split(".")]
            if max(parts) > 255:
                return None
            value = permute(int.from_bytes(bytes(parts), "big"), 2**32, self.key, kind)
            return ".".join(map(str, value.to_bytes(4, "big")))
        if kind == "ipv6":
            if len([part for part in text.split(":") if part]) < 3 or not _digits(text):
                return None  # names joined by two colons in program code
            try:
                value = int(IPv6Address(text))
            except AddressValueError:
                return None
            return str(IPv6Address(permute(value, 2**128, self.key, kind)))
        if kind == "card":
            digits = _digits(text)
            if _luhn(digits[:-1]) != int(digits[-1]):
                return None
            body = digits[0] + substitute(digits[1:-1], self.key, f"card{digits[0]}")
            return _fill(text, body + str(_luhn(body)))
        if kind == "phone":
            digits = _digits(text)
            kept = len(digits) - min(len(digits), 10)  # the country code
            return _fill(text, digits[:kept] + substitute(digits[kept:], self.key, kind))
        if kind == "ssn":
            return _fill(text, substitute(_digits(text), self.key, kind))
        if kind == "secret":
            return text[:4] + substitute(text[4:], self.key, kind,
                                         [DIGITS + "ABCDEFGHIJKLMNOPQRSTUVWXYZ"] * (len(text) - 4))
        if kind in ("assigned", "bearer"):
            plain = all(char in HEX for char in text)
            pieces, before = [], ""
            for start in range(0, len(text), SECRET_PIECE):
                piece = text[start:start + SECRET_PIECE]
                pieces.append(substitute(piece, self.key, ("hex" if plain else kind) + before,
                                         [HEX] * len(piece) if plain else None))
                # What comes before decides on the permutation, so that equal pieces do not show.
                before = blake2b((before + piece).encode(), key=self.key, digest_size=8).hexdigest()
            return "".join(pieces)
        if kind in ("first", "titled"):
            names = next(names for names in FIRST_NAMES if text in names)
            return names[permute(names.index(text), len(names), self.key, names[0])]
        return substitute(text, self.key, "surname")

    def card(self, text: str, start: int, end: int) -> tuple[int, int, str] | None:
        """The first card number in a run of digits: its start, its end and its surrogate."""
        for begin in (start, *(match.start() for match in _CARD_START.finditer(text, start, end))):
            # From a later start, the number may reach beyond the run.
            run = _CARD_RUN.match(text, begin)
            ends = [match.start() for match in _CARD_END.finditer(text, begin, run.end())] if run else []
            for stop in reversed(ends):
                new = self.of("card", text[begin:stop]) if len(_digits(text[begin:stop])) >= 13 else None
                if new is not None:
                    return begin, stop, new
        return None

    def replace(self, text: str) -> tuple[str, int]:
        """The text with surrogates, and how many entities were replaced."""
        spans, names, count = [], {}, 0
        match = ENTITIES.search(text)
        while match:
            before, after = len(spans), match.end()
            for kind, found in match.groupdict().items():
                if found and kind == "card":
                    card = self.card(text, *match.span())
                    if card:
                        spans.append(card)
                        after = card[1]
                    continue
                new = self.of(kind, found) if found else None
                if new is not None:
                    spans.append((*match.span(kind), new))
                    if kind in NAME_KINDS:
                        names.setdefault(found, new)
            count += len(spans) > before
            match = ENTITIES.search(text, after)
        if names:
            # A name that the text gives in full somewhere is replaced wherever it stands alone.
            gaps = zip([0, *(end for _, end, _ in spans)], [*(start for start, _, _ in spans), len(text)])
            mentions = [(*match.span(), names[match[0]]) for start, end in gaps
                        for match in _MENTION.finditer(text, start, end) if match[0] in names]
            spans, count = sorted(spans + mentions), count + len(mentions)
        out, last = [], 0
        for start, end, new in spans:
            out += [text[last:start], new]
            last = end
        return "".join(out) + text[last:], count


def replace_entities(documents: DataFrame, key: bytes) -> DataFrame:
    """``documents`` with surrogates in ``text``, and the number of ``entities`` replaced.

    All other columns are kept, but for one named ``entities``, which is replaced. Texts
    without entities, empty and null ones come out unchanged with 0 entities. Emails,
    phone, card and social security numbers, IP addresses, access keys, assigned passwords
    and tokens, and names after a title or with a common first name are found; so are all other
    mentions of such a first name or surname in the same text.
    """
    surrogates = Surrogates(key)
    columns = [name for name in documents.columns if name != "entities"]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            rows = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, CANDIDATE), False))
            found = [surrogates.replace(text) for text in texts.take(rows).to_pylist()]
            changed = [k for k, (_, count) in enumerate(found) if count]
            places = rows.take(pa.array(changed, pa.int64())).to_numpy()
            mask, counts = [False] * len(texts), [0] * len(texts)
            for place, k in zip(places, changed):
                mask[place], counts[place] = True, found[k][1]
            new = pc.replace_with_mask(texts, pa.array(mask),
                                       pa.array([found[k][0] for k in changed], texts.type))
            arrays = [new if name == "text" else batch[name] for name in columns]
            yield pa.record_batch([*arrays, pa.array(counts, pa.int32())], [*columns, "entities"])

    source = documents.select(*columns)
    schema = source.withColumn("entities", F.lit(0)).schema
    return map_texts(source, replace, schema)
