"""Secrets in texts, found by one deterministic automaton for all rules.

The rules' regular expressions are compiled together: subset construction gives one
automaton that searches for every rule at once, minimisation shrinks it, and its
transitions are a flat array indexed by state and byte. A text is read once, byte by
byte; the state says which rules match up to here. Where a rule stops matching, an
automaton of the reversed rule runs back to the leftmost start.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret. ``pattern`` may use literals, ``[...]``, ``(...)``, ``|``, ``?``,
    ``*``, ``+`` and ``{m,}``, and has to end in fixed text or a repeated class. The last
    group, or else the whole match, must have ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    any_case: bool = False


#: Rules that every scan applies, in the order that breaks ties.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, True),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Further forms of credentials.
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + MORE_RULES

SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


# --- regular expression -> tree -> automaton with empty moves ---------------------------


def _parse(pattern: str, any_case: bool):
    """The pattern's tree of ("bytes", set), ("all", parts), ("any", parts) and
    ("repeat", part, least, most)."""
    at = 0

    def char() -> int:
        nonlocal at
        c = pattern[at]
        at += 1
        if c == "\\":
            c = pattern[at]
            at += 1
            if c == "x":
                at += 2
                return int(pattern[at - 2 : at], 16)
        return ord(c)

    def members() -> set[int]:
        nonlocal at
        found: set[int] = set()
        while pattern[at] != "]":
            low = high = char()
            if pattern[at] == "-" and pattern[at + 1] != "]":
                at += 1
                high = char()
            found |= set(range(low, high + 1))
        at += 1
        return found

    def choice():
        nonlocal at
        options = [sequence()]
        while at < len(pattern) and pattern[at] == "|":
            at += 1
            options.append(sequence())
        return ("any", options)

    def sequence():
        nonlocal at
        parts = []
        while at < len(pattern) and pattern[at] not in "|)":
            if pattern[at] == "(":
                at += 1
                part = choice()
                at += 1
            elif pattern[at] == "[":
                at += 1
                part = ("bytes", members())
            else:
                part = ("bytes", {char()})
            if part[0] == "bytes" and any_case:
                part = ("bytes", {x for b in part[1] for x in chr(b).lower().encode() + chr(b).upper().encode()})
            times = re.compile(r"([?*+])|\{(\d+),\}").match(pattern, at)
            if times:
                at = times.end()
                least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(times[1]) or (int(times[2]), None)
                part = ("repeat", part, least, most)
            parts.append(part)
        return ("all", parts)

    return choice()


class _Moves:
    """States with one move on a set of bytes, or with empty moves."""

    def __init__(self):
        self.on: list[tuple[frozenset, int] | None] = []
        self.free: list[list[int]] = []

    def state(self, on=None, free=()) -> int:
        self.on.append(on)
        self.free.append(list(free))
        return len(self.on) - 1

    def add(self, tree, then: int, backwards: bool) -> int:
        """A state from which ``tree`` leads to ``then``."""
        kind, body = tree[:2]
        if kind == "bytes":
            return self.state(on=(frozenset(body), then))
        if kind == "any":
            return self.state(free=[self.add(x, then, backwards) for x in body])
        if kind == "all":
            for part in body if backwards else reversed(body):
                then = self.add(part, then, backwards)
            return then
        least, most = tree[2:]
        if most is None:
            loop = self.state(free=[then])
            self.free[loop].append(self.add(body, loop, backwards))
            then = loop
        else:
            then = self.state(free=[then, self.add(body, then, backwards)])
        for _ in range(least):
            then = self.add(body, then, backwards)
        return then

    def closed(self, states) -> frozenset:
        seen = set(states)
        todo = list(seen)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return frozenset(seen)


class Automaton(NamedTuple):
    """``moves[state + byte]`` is the next state; states count in steps of 256. States from
    ``accepting`` on match: ``matched`` gives the rules, by state."""

    moves: list[int]
    start: int
    accepting: int
    matched: dict[int, tuple[int, ...]]
    dead: int | None


def compile_rules(rules: tuple[Rule, ...], search: bool = True, backwards: bool = False) -> Automaton:
    """One minimal automaton for all rules; with ``search``, a match may start anywhere."""
    nfa = _Moves()
    ends = [nfa.state() for _ in rules]
    start = nfa.closed(nfa.add(_parse(r.pattern, r.any_case), end, backwards) for r, end in zip(rules, ends, strict=True))
    sets = sorted({on[0] for on in nfa.on if on}, key=sorted)
    _, first, class_of = np.unique([[b in s for s in sets] for b in range(256)], axis=0, return_index=True, return_inverse=True)
    after = {s: nfa.closed([on[1]]) for s, on in enumerate(nfa.on) if on}
    steps = [{s: to for s, to in after.items() if byte in nfa.on[s][0]} for byte in first.tolist()]
    always = start if search else frozenset()
    number, todo, rows = {start: 0}, [start], []
    while len(rows) < len(todo):  # subset construction
        row = []
        for step in steps:
            to = always.union(*(step[s] for s in todo[len(rows)] if s in step))
            if to not in number:
                number[to] = len(todo)
                todo.append(to)
            row.append(number[to])
        rows.append(row)
    moves = np.array(rows)
    accepts = [tuple(k for k, end in enumerate(ends) if end in s) for s in todo]
    groups = sorted(set(accepts))
    group = block = np.array([groups.index(a) for a in accepts])
    mark = np.random.default_rng(1).integers(1, 2**62, moves.shape[1] + 1).astype(np.uint64)
    while True:  # minimisation: split blocks whose states move to different blocks
        signature = (np.column_stack([block, block[moves]]).astype(np.uint64) * mark).sum(axis=1)
        _, one_of, finer = np.unique(signature, return_index=True, return_inverse=True)
        if len(one_of) == len(np.unique(block)):
            break
        block = finer
    order = np.argsort(group[one_of], kind="stable")  # states without a match come first
    one_of, block = one_of[order], np.argsort(order)[finer]
    small = block[moves[one_of]][:, class_of.ravel()] * 256
    matched = {i * 256: accepts[s] for i, s in enumerate(one_of.tolist()) if accepts[s]}
    dead = number.get(frozenset())
    return Automaton(small.ravel().tolist(), int(block[0]) * 256, min(matched, default=len(one_of) * 256), matched, None if dead is None else int(block[dead]) * 256)


class Scanner:
    """Finds the leftmost, longest, non-overlapping matches of each rule."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.forward = compile_rules(rules)
        self.back = [compile_rules((r,), search=False, backwards=True) for r in rules]
        self.exact = [re.compile(r.pattern.encode(), re.IGNORECASE if r.any_case else 0) for r in rules]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) in characters, by start, then by the order of the rules."""
        data = text.encode("utf-8", "surrogatepass")
        found = []
        free_from = [0] * len(self.rules)
        for rule, end in self._ends(data):
            start = self._start(data, rule, end, free_from[rule])
            if start is None:
                continue
            free_from[rule] = end
            match = self.exact[rule].fullmatch(data, start, end)
            if match and len(match[match.lastindex or 0]) >= self.rules[rule].least:
                found.append((start, rule, end))
        chars = (lambda at: at) if len(data) == len(text) else (lambda at: len(data[:at].decode("utf-8", "surrogatepass")))
        return [(self.rules[rule].kind, chars(start), chars(end)) for start, rule, end in sorted(found)]

    def _ends(self, data: bytes) -> list[tuple[int, int]]:
        moves, state, accepting, matched = self.forward.moves, self.forward.start, self.forward.accepting, self.forward.matched
        ends: list[tuple[int, int]] = []
        last: dict[int, int] = {}  # rules that match up to here: where they last did
        for at, byte in enumerate(data):
            state = moves[state + byte]
            if state >= accepting:
                for rule in matched[state]:
                    if last.get(rule, at) < at - 1:
                        ends.append((rule, last[rule] + 1))
                    last[rule] = at
        ends += [(rule, at + 1) for rule, at in last.items()]
        return ends

    def _start(self, data: bytes, rule: int, end: int, least: int) -> int | None:
        moves, state, accepting, _, dead = self.back[rule]
        start = None
        for at in range(end - 1, least - 1, -1):
            state = moves[state + data[at]]
            if state >= accepting:
                start = at
            elif state == dead:
                break
        return start


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All secrets in a text: an array of (kind, start, end), positions in code points.

    Null and empty texts have none. Texts are read whole, whatever their length.
    """

    scanner = Scanner(rules)

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        found = [[dict(kind=k, start=s, end=e) for k, s, e in scanner.spans(x)] if x else [] for x in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return scan(text)


def span_digest(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
