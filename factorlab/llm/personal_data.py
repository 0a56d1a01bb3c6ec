"""Find personal data by expanding anchors.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits, URL schemes
and cues such as `password` or `iban`.  From each anchor a small deterministic parser
expands to the boundaries of the e-mail address, network address, card or phone number,
account or secret around it and validates it.  Text without anchors costs nothing more.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame

from factorlab.llm.batches import map_batches, result_schema

#: Kinds in the order in which spans are listed; the first four are the base kinds.
KINDS = ("email", "ip", "card", "phone", "login", "account", "secret")
BASE_KINDS = KINDS[:4]

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGITS = re.compile(r"[0-9]+")
ADDRESS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: The user and password part of a URL, up to its at-sign.
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[^\s/?#]+")
QUOTED = r""" "([^"\n]{6,}+)" | '([^'\n]{6,}+)' """
#: What may follow a cue for a secret: a separator, then a value, in quotes or not.
SECRET = re.compile(rf"""["']? \s{{0,3}} [:=\#] \s{{0,3}} (?: {QUOTED} | ([^\s"',;]{{6,}}) )""", re.VERBOSE)
#: An IBAN in groups of four, or digits in groups.
GROUPED = r"""(?: [A-Za-z]{2}[0-9]{2} (?: [ -]? (?: [A-Z]{4} | (?=[A-Za-z]*[0-9])[0-9A-Za-z]{4} ) (?![a-z]) ){2,7}
                   (?: [ -]? (?=[A-Z]*[0-9])[0-9A-Z]{1,3} \b )?
                 | (?= (?: [ -]?[0-9] ){6} ) [0-9]+ (?: [ -][0-9]{2,} )* )"""
NAMED = r"(?: [\s_-]{0,3} (?i:number|num|no|nr|id|code|is) \b \.? )*+"
#: Everything between a cue and its value.
BEFORE_VALUE = re.compile(rf"""{NAMED} ["']? \s{{0,3}} [:=\#]? \s{{0,3}}""", re.VERBOSE)
#: What may follow a cue for an account: words such as `number`, then a value after a separator or, if it
#: looks like a number, after a blank.
ACCOUNT = re.compile(rf"""{NAMED} ["']?
    (?: \s{{0,3}} [:=\#] \s{{0,3}} (?: {QUOTED} | ( {GROUPED} [^\s"',;]* | [^\s"',;]{{6,}} ) )
      | [^\S\n]{{1,3}} ( {GROUPED} \b | (?=[A-Z]*[0-9])[0-9A-Z]{{6,}} \b ) )""", re.VERBOSE)
ACCESS_KEY = re.compile(r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])")

ACCOUNT_CUES = ("account", "iban", "passport", "ssn", "customer id", "customer_id", "user id", "user_id")
SECRET_CUES = ("password", "passwd", "secret", "token", "api_key", "api-key", "api key", "apikey")


@lru_cache(maxsize=1)
def anchors():
    """The automaton over all anchors, in lower case; a match gives (what to parse, anchor length)."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    fixed = {"@": "email", "+": "phone", "://": "login", "akia": "key"} | dict.fromkeys("0123456789", "digit")
    cues = dict.fromkeys(ACCOUNT_CUES, "account") | dict.fromkeys(SECRET_CUES, "secret")
    for text, kind in (fixed | cues).items():
        automaton.add_word(text, (kind, len(text)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind as KINDS lists them, then by start.

    Base kinds are found leftmost first without overlap within a kind, and a candidate that
    fails its validation uses up its characters.  Logins, accounts and secrets are added
    whole, except those that lie within another span.  An account or secret holds a digit:
    without one, `password: required` can't be told from prose and stays."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(("email", "ip", "card", "phone", "account", "secret"), 0)  # where the next match of a kind may begin
    lowered = text.lower()
    if len(lowered) != len(text):  # the capital I with a dot becomes two characters
        lowered = text.replace("\u0130", "i").lower()
    for last, (what, length) in anchors().iter(lowered):
        at = last - length + 1
        if what == "digit":
            if at >= free["ip"]:
                match = ADDRESS.match(text, at)
                free["ip"] = match.end() if match else DIGITS.match(text, at).end()
                if match and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match[0].split(".")):
                    found["ip"].append(match.span())
            if at >= free["card"]:
                match = CARD.match(text, at)
                free["card"] = match.end() if match else at + 1
                digits = match[0].replace(" ", "").replace("-", "") if match else ""
                if 13 <= len(digits) <= 19 and luhn(digits):
                    found["card"].append(match.span())
        elif what == "email":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL:
                start -= 1
            match = DOMAIN.match(text, at + 1) if start < at else None
            if match:
                free["email"] = match.end()
                found["email"].append((start, match.end()))
        elif what == "phone":
            match = PHONE.match(text, at) if at >= free["phone"] else None
            if match:
                free["phone"] = match.end()
                if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                    found["phone"].append(match.span())
        elif what == "login":
            if match := LOGIN.match(text, at):
                found["login"].append((at + 3, match[0].index("@") + at))
        elif what == "key":
            if match := ACCESS_KEY.match(text, at):
                found["secret"].append(match.span())
        elif (BEFORE_VALUE.match(text, last + 1).end() >= free[what]  # else the value was read with an earlier cue's
              and (match := (ACCOUNT if what == "account" else SECRET).match(text, last + 1))):
            free[what] = match.end()
            value, (start, end) = match[match.lastindex], match.span(match.lastindex)
            if any("0" <= c <= "9" for c in value):
                found[what].append((start, end - len(value) + len(value.rstrip(".:!?)")) if what == "account" else end))
    reach, kept = 0, {kind: [] for kind in KINDS}
    for start, back, order in sorted((a, -b, order) for order, kind in enumerate(KINDS) for a, b in found[kind]):
        if order < len(BASE_KINDS) or -back > reach:
            kept[KINDS[order]].append((start, -back))
        reach = max(reach, -back)
    return [(kind, *span) for kind in KINDS for span in kept[kind]]


def redact(text: str, spans: Iterable[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: its id and spans, an array of (kind, start, end) as `find_spans` gives them.

    Null text has no spans."""

    def run(batches: Iterator[list[list]]) -> Iterable[dict]:
        for ids, texts in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t)] if t else [] for t in texts]
            yield {id_col: ids, "spans": spans}

    schema = result_schema(docs, "spans array<struct<kind: string, start: long, end: long>>", id_col)
    return map_batches(docs, [id_col, text_col], run, schema)


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs with personal data in the text replaced by its kind; null text stays null, and so do all other columns."""

    names = docs.columns
    at = names.index(text_col)

    def run(batches: Iterator[list[list]]) -> Iterable[dict]:
        for columns in batches:
            columns[at] = [redact(t, find_spans(t)) if t else t for t in columns[at]]
            yield dict(zip(names, columns))

    return map_batches(docs, names, run, docs.schema)

