r"""Secret scans: an Aho-Corasick keyword prefilter, then anchored patterns at the hits.

One automaton reads the lower-cased text once.  A rule's pattern is tried only where one
of its keywords was found, anchored there, so the cost of the patterns follows the number
of hits and not the length of the text.  Long hexadecimal runs have no keyword and are
found by a direct scan.  Tokens that embed a checksum count only if it is right.

Base kinds keep the leftmost non-overlapping matches of their pattern that are long
enough; a match that fails a length test is skipped, not retried.

Defined cases: a NULL or empty text has no secrets.  Spans are [start, end) in code points.
The result is a struct column, so other columns may have any name.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import Column
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from logsift.llm.text_functions import per_text

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPANS = ArrayType(StructType([
    StructField("start", LongType()),
    StructField("rank", LongType()),
    StructField("end", LongType()),
    StructField("kind", StringType()),
]))


def long_value(match: re.Match[bytes]) -> bool:
    return len(match[2]) >= 12


def long_key(match: re.Match[bytes]) -> bool:
    return len(match[0]) >= 18


def right_checksum(match: re.Match[bytes]) -> bool:
    """The last six characters are the base-62 CRC-32 of the random part before them."""
    body, crc = match[1], zlib.crc32(match[1])
    digits = ""
    for _ in range(6):
        crc, digit = divmod(crc, 62)
        digits = BASE62[digit] + digits
    return digits.encode() == match[2] and len(body) == 30


@dataclass(frozen=True)
class Rule:
    """Keywords in lower case, the pattern anchored at them, and the test of a match."""

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[bytes]
    valid: Callable[[re.Match[bytes]], bool]


RULES = (
    Rule("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
         re.compile(rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
         long_value),
    Rule("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), long_key),
    Rule("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
         re.compile(rb"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"), right_checksum),
    Rule("npm", ("npm_",), re.compile(rb"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"), right_checksum),
)
HEX = re.compile(rb"[0-9a-f]{16,}")

#: Kinds in the order that breaks ties between spans with one start.
KINDS = ("assign", "access", "hex", "github", "npm")
MASK = "[SECRET]"
RANKS = {kind: rank for rank, kind in enumerate(KINDS)}


def scanner() -> Callable[[str | None], list[dict]]:
    """A function from a text to its spans, with the automaton built once."""
    automaton = ahocorasick.Automaton()
    for rule in RULES:
        for word in rule.keywords:
            automaton.add_word(word, (len(word), rule))
    automaton.make_automaton()

    def scan(text: str | None) -> list[dict]:
        data = (text or "").encode()
        found = [(m.start(), m.end(), "hex") for m in HEX.finditer(data)]
        done = dict.fromkeys(KINDS, 0)
        # One character per byte, so that positions in it are byte positions.
        for last, (size, rule) in automaton.iter(data.lower().decode("latin-1")):
            start = last - size + 1
            if start >= done[rule.kind] and (match := rule.pattern.match(data, start)):
                done[rule.kind] = match.end()
                if rule.valid(match):
                    found.append((start, match.end(), rule.kind))
        return in_code_points(data, found)

    return scan


def in_code_points(data: bytes, found: list[tuple[int, int, str]]) -> list[dict]:
    """Byte spans as code-point spans, by start and kind."""
    at, points, where = 0, 0, {}
    for cut in sorted({cut for start, end, _ in found for cut in (start, end)}):
        points += len(data[at:cut].decode())
        at, where[cut] = cut, points
    return sorted(
        ({"start": where[start], "rank": RANKS[kind], "end": where[end], "kind": kind} for start, end, kind in found),
        key=lambda span: (span["start"], span["rank"]))


def find_secrets(text: Column) -> Column:
    """All spans of a text, ordered by start, then kind."""
    return per_text(scanner, SPANS)(text)


def redactor() -> Callable[[str | None], str | None]:
    scan = scanner()

    def redact(text: str | None) -> str | None:
        parts, at = [], 0
        for span in scan(text):
            if span["start"] >= at:
                parts += [text[at:span["start"]], MASK]
            at = max(at, span["end"])
        return "".join([*parts, text[at:]]) if parts else text

    return redact


def redact_secrets(text: Column) -> Column:
    """``text`` with every secret replaced by ``MASK``; overlapping spans get one mask."""
    return per_text(redactor, StringType())(text)
