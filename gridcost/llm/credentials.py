"""Finding secrets in texts: by how they are written, and by formats learnt from those found so.

Values that stand behind names like ``password`` or carry a known mark are credentials for sure. From a
sample of them one probabilistic automaton is inferred for each kind: a prefix tree of the values whose
states are merged while their continuations are statistically alike (ALERGIA). One more is inferred from
other strings of the same texts. A string without any name beside it is a secret if a credential automaton
finds it as likely as its own values, and likelier than the automaton of the other strings does.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcost.session import new_run_dir

# What counts as a credential by itself: pattern, the group that holds the value, its least length.
RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
}
LEARNT = "format"
# Strings that may be a credential by their format.
STRINGS = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
# Distinct values of each kind that the automata are inferred from.
SAMPLE = 400
# Error rate of the test that keeps two states apart, and the share of its own values an automaton may miss.
ALPHA = 0.05
MISSED = 0.02

_SPANS = "array<struct<kind: string, from: int, to: int, value: string>>"
_SPAN = pa.struct([("kind", pa.string()), ("from", pa.int32()), ("to", pa.int32()), ("value", pa.string())])


class FormatAutomaton:
    """A probabilistic automaton over characters, inferred from example strings."""

    def __init__(self, examples: Iterable[str], alpha: float = ALPHA):
        self.count, self.final, self.next = [0], [0], [{}]
        self.symbols = set()
        for text in examples:
            self._insert(text)
        self._width = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()

    def _insert(self, text: str) -> None:
        state = 0
        self.count[0] += 1
        for c in text:
            self.symbols.add(c)
            if c not in self.next[state]:
                self.next[state][c] = len(self.count), 0
                self.count.append(0), self.final.append(0), self.next.append({})
            to, n = self.next[state][c]
            self.next[state][c] = to, n + 1
            self.count[to] += 1
            state = to
        self.final[state] += 1

    def _differ(self, f1: int, n1: int, f2: int, n2: int) -> bool:
        """Hoeffding's bound: the shares f1/n1 and f2/n2 can't come from one probability."""
        return abs(f1 / n1 - f2 / n2) > self._width * (1 / math.sqrt(n1) + 1 / math.sqrt(n2))

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n1, n2 = self.count[a], self.count[b]
            if self._width * (1 / math.sqrt(n1) + 1 / math.sqrt(n2)) >= 1:
                continue  # too few strings to tell them apart
            if self._differ(self.final[a], n1, self.final[b], n2):
                return False
            one, two = self.next[a], self.next[b]
            for c in one.keys() | two.keys():
                (to1, f1), (to2, f2) = one.get(c, (None, 0)), two.get(c, (None, 0))
                if self._differ(f1, n1, f2, n2):
                    return False
                if to1 is not None and to2 is not None:
                    todo.append((to1, to2))
        return True

    def _fold(self, red: int, blue: int) -> None:
        """Add the tree under ``blue`` to the automaton from ``red`` on."""
        todo = [(red, blue)]
        while todo:
            a, b = todo.pop()
            self.count[a] += self.count[b]
            self.final[a] += self.final[b]
            for c, (to, n) in self.next[b].items():
                if c in self.next[a]:
                    own, m = self.next[a][c]
                    self.next[a][c] = own, m + n
                    todo.append((own, to))
                else:
                    self.next[a][c] = to, n

    def _merge_states(self) -> None:
        """Red states are final; each blue one, a child of theirs, is merged into a red one or turns red."""
        red, known = [0], {0}
        while True:
            blue = [(self.count[to], -to, s, c) for s in red for c, (to, _) in self.next[s].items() if to not in known]
            if not blue:
                return
            _, to, s, c = max(blue)
            to = -to
            for r in red:
                if self._compatible(r, to):
                    self.next[s][c] = r, self.next[s][c][1]
                    self._fold(r, to)
                    break
            else:
                red.append(to)
                known.add(to)

    def likelihood(self, text: str) -> float:
        """Mean logarithm of the probability of each character, the end included."""
        state, total = 0, 0.0
        for c in text:
            out = self.next[state] if state is not None else {}
            n = self.count[state] if state is not None else 0
            to, f = out.get(c, (None, 0))
            # Half an occurrence is added for every character, so that rare ones stay possible.
            total += math.log((f + 0.5 * (c in self.symbols) + 0.001) / (n + 0.5 * len(self.symbols) + 1))
            state = to if to is not None else 0 if c in self.symbols else None
        n, f = (self.count[state], self.final[state]) if state is not None else (0, 0)
        return (total + math.log((f + 0.5) / (n + 0.5 * len(self.symbols) + 1))) / (len(text) + 1)


class FormatScorer:
    """Tells credentials from other strings by automata of both."""

    def __init__(self, credentials: dict[str, list[str]], others: list[str]):
        self.kinds, self.least = {}, {}
        for kind, values in credentials.items():
            # Every fourth value is held out: what the automaton makes of it sets the threshold.
            self.kinds[kind] = automaton = FormatAutomaton(v for i, v in enumerate(values) if i % 4)
            held = sorted(automaton.likelihood(v) for v in values[::4])
            self.least[kind] = held[int(MISSED * len(held))]
        self.others = FormatAutomaton(others)

    def score(self, text: str) -> float:
        """Above 0 for credentials: how much likelier a character is than needed."""
        other = self.others.likelihood(text) if self.others.symbols else -math.inf
        return max(
            (a.likelihood(text) - max(self.least[k], other) for k, a in self.kinds.items()), default=-math.inf
        )


def _written_credentials(text: str) -> Iterator[tuple[str, int, int, str]]:
    for kind, (pattern, group, least) in _COMPILED.items():
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                yield kind, m.start(), m.end(), m[group]


_COMPILED = {kind: (re.compile(pattern), group, least) for kind, (pattern, group, least) in RULES.items()}
_STRINGS = re.compile(STRINGS)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sure, maybe = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            found = sorted(_written_credentials(text), key=lambda s: s[1])
            sure.append([dict(zip(("kind", "from", "to", "value"), s, strict=True)) for s in found])
            maybe.append([])
            i, reach = 0, 0
            for m in _STRINGS.finditer(text):
                while i < len(found) and found[i][1] < m.end():
                    i, reach = i + 1, max(reach, found[i][2])
                if reach <= m.start():
                    maybe[-1].append({"kind": LEARNT, "from": m.start(), "to": m.end(), "value": m[0]})
        columns = [batch.column("doc"), pa.array(sure, pa.list_(_SPAN)), pa.array(maybe, pa.list_(_SPAN))]
        yield pa.record_batch(columns, names=["doc", "sure", "maybe"])


def _sample(spans: DataFrame, size: int) -> dict[str, list[str]]:
    """Up to ``size`` distinct values of each kind, chosen and ordered by hash."""
    values = spans.where(F.length("value") <= 200).select("kind", "value").distinct()
    order = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    chosen = values.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    out: dict[str, list[str]] = {}
    for r in chosen.orderBy("kind", "place").collect():
        out.setdefault(r.kind, []).append(r.value)
    return out


def find_secrets(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample: int = SAMPLE,
) -> DataFrame:
    """``doc`` and ``secrets``, an array of ``kind, from, to, value``, for every row.

    Places count characters from 0, ``to`` is exclusive; ``value`` is the secret without the name before it.
    Kinds are those of ``RULES`` and ``format`` for strings that only look like credentials. Spans of one kind
    don't overlap; they are ordered by start, then kind as listed.

    ``labelled`` (``kind``, ``value``) holds known credentials to learn formats from; by default those that the
    rules find in ``docs`` serve. At most ``sample`` distinct values of a kind are used, each of 200 characters at
    most; kinds with fewer than 8 are not learnt. Null and empty texts have no secrets. Repeated rows are
    returned as often. Other columns are ignored.
    """
    spark = docs.sparkSession
    place = new_run_dir(spark, "credentials")
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    rows.mapInArrow(_strings, f"doc long, sure {_SPANS}, maybe {_SPANS}").write.parquet(place)
    found = spark.read.parquet(place)
    known = found.select(F.explode("sure").alias("s")).select("s.*") if labelled is None else labelled
    others = _sample(found.select(F.explode("maybe").alias("s")).select("s.*"), sample).get(LEARNT, [])
    credentials = {k: v for k, v in _sample(known, sample).items() if len(v) >= 8}
    scorer = spark.sparkContext.broadcast(FormatScorer(credentials, others))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = {k: i for i, k in enumerate([*RULES, LEARNT])}
        for batch in batches:
            secrets = []
            for sure, maybe in zip(batch.column("sure"), batch.column("maybe"), strict=True):
                spans = sure.as_py() + [s for s in maybe.as_py() if scorer.value.score(s["value"]) > 0]
                secrets.append(sorted(spans, key=lambda s: (s["from"], order[s["kind"]])))
            yield pa.record_batch([batch.column("doc"), pa.array(secrets, pa.list_(_SPAN))], names=["doc", "secrets"])

    return found.mapInArrow(judge, f"doc long, secrets {_SPANS}")
