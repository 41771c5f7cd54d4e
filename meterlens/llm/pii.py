"""Personal data found by cues: one Aho-Corasick pass marks at-signs, schemes, digits and
identifier words, and a parser for each cue expands it to its boundaries and validates it."""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from meterlens.llm import spans
from meterlens.llm.corpus import map_texts, read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "login")

#: Words after which an account number may follow.
ACCOUNT_WORDS = ("IBAN", "Iban", "iban", "Account", "account", "ACCOUNT", "Konto", "cuenta", "compte")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"[\x20:#.]{0,3}(?:(?:no|nr|IBAN)[\x20:#.]{0,3})?([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_LOGIN = re.compile(r"[A-Za-z0-9._~%!$&*+,;=-]+:[^\s@/:]+@[A-Za-z0-9.-]+")


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) << (k & 1)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _iban_valid(text: str) -> bool:
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _cues() -> ahocorasick.Automaton:
    cues = ahocorasick.Automaton()
    for word, cue in [("@", "@"), ("+", "+"), ("://", ":"), *((d, "0") for d in "0123456789"), *((w, "a") for w in ACCOUNT_WORDS)]:
        cues.add_word(word, cue)
    cues.make_automaton()
    return cues


_CUES = _cues()


def find(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the personal data in ``text``, in order of their cues.

    For each kind a search goes on where its last match ended, also after a match that its
    validation dropped.
    """
    found = []
    email = ip = card = phone = account = 0  # where the next match of each kind may start
    for last, cue in _CUES.iter(text):
        if cue == "0":
            if last >= card:
                match = _CARD.match(text, last)
                card = match.end() if match else last + 1
                if match:
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and _luhn(digits):
                        found.append((last, card, "card"))
            if last >= ip:
                match = _IP.match(text, last)
                ip = (match or _DIGITS.match(text, last)).end()
                if match and all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
                    found.append((last, ip, "ip"))
        elif cue == "@":
            start = last
            while start > email and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (match := _DOMAIN.match(text, last + 1)):
                email = match.end()
                found.append((start, email, "email"))
        elif cue == "+":
            if last >= phone and (match := _PHONE.match(text, last)):
                phone = match.end()
                if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
                    found.append((last, phone, "phone"))
        elif cue == ":":
            if match := _LOGIN.match(text, last + 1):
                found.append((*match.span(), "login"))
        elif last >= account and (match := _IBAN.match(text, last + 1)) and _iban_valid(match[1]):
            account = match.end(1)
            found.append((*match.span(1), "account"))
    return found


def personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` of every whole text; null and empty texts have no spans.

    Kinds: email addresses, IPv4 addresses, payment cards (Luhn), international phone numbers,
    bank accounts (IBAN check digits) after an account word, and logins inside web addresses.
    """
    return map_texts(docs, lambda text: [spans.row(*s, KINDS) for s in find(text)], spans.SPANS, "spans")


def redacted(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)`` with every span replaced by its kind in square brackets; where spans
    overlap, the one that starts first covers the rest."""

    def redact(text: str) -> str:
        out, at = [], 0
        for start, end, kind in sorted(find(text)):
            if start >= at:
                out += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join([*out, text[at:]])

    return map_texts(docs, redact, "string", "text")


def personal_data_digests(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and list of the personal data in the whole ``documents`` table."""
    return spans.digests(personal_data(read_table(spark, root, "documents")), BASE_KINDS)
