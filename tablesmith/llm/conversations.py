"""Repairing the structure of conversations at the least cost.

A sound conversation has an optional system turn and then user and assistant
in turn, or no turns at all.  Turns that are blank or repeat an earlier one
must go; others may stay, change their role or go, and empty turns may be put
in.  What each turn is, its role and its fault, is one symbol, and the cheapest
edits depend on the symbols alone:

1. Spark classifies the turns and spells every conversation as a string of
   symbols, a character a turn.  Equal strings are solved once.
2. The distinct strings are compressed to a grammar (Re-Pair: the most frequent
   neighbours become a symbol of their own, again and again).  Each symbol has
   a matrix: the cost and the edits of the cheapest way from one state of the
   sound form to another.  A rule's matrix is the min-plus product of those of
   its two halves, so conversations share the work of their common parts.
   Edits are ropes, which join in constant time.
3. The edits go back to the turns by joins on numbers; texts are sent once.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..operators.keys import assign_ids
from ..workspace import materialize

SPACE = " \t\n\x0b\x0c\r"
#: Initials of the roles of the sound form; any other role comes fourth.
ROLES = "sua"
FAULTS = ("", "blank", "duplicate", "truncated")
LEGAL = {"su", "ua", "au"}
#: What edits cost; a truncated turn that stays costs ``TRUNCATED`` more.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: From a state (0 start, 1 after system, 2 after user, 3 after assistant) by a role to the next.
MOVES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
SOUND_ENDS = (0, 3)
#: Turns spelled in one task before the parts of a conversation are joined.
PART_TURNS = 4096
#: Distinct symbol strings that share a grammar.
SHARED_STRINGS = 5000

Rope = str | tuple  # a text, or two ropes
Matrix = list[list[tuple[int, Rope] | None]]


def spell(rope: Rope) -> Iterator[str]:
    """The texts that make up a rope, in order."""
    waiting = [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            yield part
        else:
            waiting += [part[1], part[0]]


def comes_first(a: Rope, b: Rope) -> bool:
    """Whether ``a`` reads less than ``b``."""
    if isinstance(a, str) and isinstance(b, str):
        return a < b
    left, right = (c for part in spell(a) for c in part), (c for part in spell(b) for c in part)
    return next((x < y for x, y in zip(left, right) if x != y), False)


def join_ropes(a: Rope, b: Rope) -> Rope:
    return a + b if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= 64 else (a, b)


def multiply(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest ways through ``a`` and then ``b``; of equally cheap ones
    that whose edits read least.  Of those neither begins with the other, so the
    choice holds whatever follows."""
    out: Matrix = [[None] * 4 for _ in range(4)]
    for i, row in enumerate(a):
        for j in range(4):
            for k, first in enumerate(row):
                if first and (then := b[k][j]):
                    cost, best = first[0] + then[0], out[i][j]
                    if best is None or cost <= best[0]:
                        edits = join_ropes(first[1], then[1])
                        if best is None or cost < best[0] or comes_first(edits, best[1]):
                            out[i][j] = cost, edits
    return out


def _either(a: Matrix, b: Matrix) -> Matrix:
    return [[min((x for x in pair if x), default=None) for pair in zip(*rows)] for rows in zip(a, b)]


def _insertions() -> Matrix:
    """Up to three turns put in; more never pay."""
    none: Matrix = [[(0, "") if i == j else None for j in range(4)] for i in range(4)]
    one: Matrix = [[(INSERT, "I") if j in (MOVES.get((i, "u")), MOVES.get((i, "a"))) else None for j in range(4)] for i in range(4)]
    return _either(none, multiply(one, _either(none, multiply(one, _either(none, one)))))


INSERTIONS = _insertions()


def turn_matrix(role: str, fault: str) -> Matrix:
    """All that can be done with one turn, after turns put in before it."""
    own: Matrix = [[(DELETE, "D") if i == j else None for j in range(4)] for i in range(4)]
    if fault in ("", "truncated"):
        more = TRUNCATED if fault else 0
        for (i, to), j in MOVES.items():
            edit = (more, "K") if to == role else (more + REROLE, "R") if to != "s" else None
            if edit:
                own[i][j] = min(edit, own[i][j] or edit)
    return multiply(INSERTIONS, own)


@dataclass(frozen=True)
class Part:
    """What a symbol stands for: its first and last role, its counts (blank,
    duplicate, truncated, illegal neighbours) and its matrix."""

    first: str
    last: str
    counts: tuple[int, int, int, int]
    matrix: Matrix

    def then(self, other: Part) -> Part:
        blank, duplicate, truncated, illegal = map(sum, zip(self.counts, other.counts))
        return Part(self.first, other.last, (blank, duplicate, truncated, illegal + (self.last + other.first not in LEGAL)), multiply(self.matrix, other.matrix))


def symbol(role: int, fault: int) -> str:
    return chr(65 + 4 * role + fault)


TURNS = {ord(symbol(r, f)): Part(role, role, tuple(int(f == k) for k in (1, 2, 3)) + (0,), turn_matrix(role, fault)) for r, role in enumerate(ROLES + "?") for f, fault in enumerate(FAULTS)}


def compress(strings: list[list[int]]) -> dict[int, tuple[int, int]]:
    """Re-Pair: replace frequent neighbours in ``strings`` by new symbols until
    no two occur together twice.  Pairs about as frequent as the most frequent
    one are replaced in the same pass.  Returns the rules, parts first."""
    rules: dict[int, tuple[int, int]] = {}
    while True:
        counts = Counter(pair for s in strings for pair in zip(s, s[1:]))
        most = max(counts.values(), default=0)
        if most < 2:
            return rules
        new = {pair: 1000 + len(rules) + i for i, pair in enumerate(p for p, n in counts.items() if 2 * n > most and n > 1)}
        rules |= {number: pair for pair, number in new.items()}
        for s in strings:
            at, to = 0, 0
            while at < len(s):
                number = new.get((s[at], s[at + 1])) if at + 1 < len(s) else None
                s[to] = s[at] if number is None else number
                at, to = at + 1 + (number is not None), to + 1
            del s[to:]


def solve(strings: list[str]) -> Iterator[tuple[tuple[int, int, int, int], int, str]]:
    """Counts, cost and edits for each string of symbols."""
    coded = [list(map(ord, s)) for s in strings]
    parts = dict(TURNS)
    for number, (a, b) in compress(coded).items():
        parts[number] = parts[a].then(parts[b])
    for s in coded:
        whole = parts[s[0]]
        for number in s[1:]:
            whole = whole.then(parts[number])
        ways = multiply(whole.matrix, INSERTIONS)[0]
        cost, edits = min((ways[end][0], "".join(spell(ways[end][1]))) for end in SOUND_ENDS if ways[end])
        yield whole.counts, cost, edits


def repaired_turns(symbols: str, edits: str) -> list[tuple[int | None, str | None]]:
    """The turns after ``edits``: the number of the turn it was, null if put in,
    and its new role, null if it keeps its own."""
    turns, at, after = [], 0, ""
    for edit in edits:
        if edit == "K":
            after = ROLES[(ord(symbols[at]) - 65) // 4]
            turns.append((at, None))
        elif edit in "RI":
            after = "a" if after == "u" else "u"
            turns.append((at if edit == "R" else None, {"u": "user", "a": "assistant"}[after]))
        at += edit != "I"
    return turns


def _solutions(strings: DataFrame) -> DataFrame:
    schema = "symbols string, blank long, duplicate long, truncated long, illegal long, cost long, audit string, turns array<struct<at: long, role: string>>"
    turn = pa.list_(pa.struct([("at", pa.int64()), ("role", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, SHARED_STRINGS):
                texts = whole.column(0).slice(first, SHARED_STRINGS).to_pylist()
                rows = [(*counts, cost, audit) for counts, cost, audit in solve(texts)]
                turns = [[{"at": a, "role": r} for a, r in repaired_turns(t, row[-1])] for t, row in zip(texts, rows)]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 5 + [pa.string()])]
                yield pa.RecordBatch.from_arrays([pa.array(texts), *columns, pa.array(turns, turn)], ["symbols", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"])

    return strings.mapInArrow(run, schema)


def _classify(rows: DataFrame) -> DataFrame:
    """conv, turn, role, digest of the text, symbol, and whether the turn's
    number is new to the conversation."""
    text = F.rtrim("text", F.lit(SPACE))
    ranked = lambda *by: F.row_number().over(Window.partitionBy("conv", *by).orderBy("turn"))
    fault = F.when(F.col("end") == "", 1).when(ranked("role", "digest") > 1, 2).when(~F.col("end").isin(*".!?"), 3).otherwise(0)
    role = F.lit(len(ROLES))
    for i, initial in enumerate(ROLES):
        role = F.when(F.col("role").startswith(initial), i).otherwise(role)
    turns = rows.select("conv", "turn", "role", F.md5(F.col("text").cast("binary")).alias("digest"), F.substring(F.coalesce(text, F.lit("")), -1, 1).alias("end"))
    return turns.select("conv", "turn", "role", "digest", F.char(65 + 4 * role + fault).alias("symbol"), (F.col("turn").isNotNull() & (ranked("turn") == 1)).cast("int").alias("fresh"))


def repair(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The report and the repaired turns of all conversations.

    The report has ``id_col``, gaps (missing turn numbers), blank, duplicate,
    truncated, illegal (neighbours whose roles may not follow each other), cost
    and audit: an initial for each edit (keep, rerole, delete, insert), the
    cheapest that there are and of these the first in the alphabet.  The turns
    have ``id_col``, place, role and text, conversation after conversation.

    Turns are ordered by number, nulls first; those of one number by role and
    the digest of their text.  A null text is blank, a null or empty role is
    none of the known ones, and turns without ``id_col`` are one conversation.
    Repeated rows are duplicates.  An empty table gives empty ones."""
    conv = F.coalesce(F.concat(F.lit("="), F.col(id_col).cast("string")), F.lit(""))
    named = rows.select(conv.alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    order = [F.asc(c) if c == "conv" else F.asc_nulls_first(c) for c in ("conv", "turn", "role", "digest")]
    numbered = assign_ids(_classify(named), order, "n", start=0)

    ordered = lambda key, value: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(key, value))), lambda x: x[value]), "")
    parts = numbered.groupBy("conv", F.floor(F.col("n") / PART_TURNS).alias("part")).agg(ordered("n", "symbol").alias("symbols"), F.min("n").alias("first"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.sum("fresh").alias("turns"))
    whole = parts.groupBy("conv").agg(ordered("part", "symbols").alias("symbols"), F.min("first").alias("first"), F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"))
    whole = materialize(whole)
    solved = materialize(_solutions(whole.select("symbols").distinct()))
    found = whole.join(broadcast_if_small(solved), "symbols")

    own = F.when(F.col("conv") != "", F.substring("conv", 2, 2**31 - 1)).cast(rows.schema[id_col].dataType).alias(id_col)
    report = found.select(own, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    steps = found.select("conv", "first", F.posexplode("turns").alias("place", "step")).select("conv", "place", (F.col("first") + F.col("step.at")).alias("n"), F.col("step.role").alias("new_role"))
    kept = materialize(steps.where("n is not null").join(numbered.select("n", "turn", "role", "digest"), "n").select("conv", "turn", "role", "digest", "place", "new_role"))
    k = broadcast_if_small(kept).alias("k")
    source = named.withColumn("digest", F.md5(F.col("text").cast("binary"))).alias("s")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"k.{c}")) for c in ("conv", "turn", "role", "digest")]
    texts = source.join(k, same).select("s.conv", "place", F.coalesce("new_role", "s.role").alias("role"), "text")
    added = steps.where("n is null").select("conv", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    placed = texts.unionByName(added).repartition("conv").sortWithinPartitions("conv", "place")

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:  # equal rows of a conversation share a place
            at = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            yield batch.filter(pa.array([x != y for x, y in zip(at, [last, *at])], pa.bool_()))
            last = at[-1] if at else last

    turns = placed.mapInArrow(once, "conv string, place int, role string, text string")
    return report, turns.select(own, "place", "role", "text")


def digest_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``id_col`` and repaired_sha256, the digest of the lines ``role:text`` of
    each conversation.  ``turns`` are as :func:`repair` returns them, so each
    conversation is read once, in order, however long it is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, has = None, None, False
        ids, found = [], []
        for batch in batches:
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not has or conv != now:
                    if has:
                        ids.append(now)
                        found.append(digest.hexdigest())
                    now, digest, has = conv, hashlib.sha256(), True
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text or ''}".encode())
        if has:
            ids.append(now)
            found.append(digest.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(found, pa.string())], [id_col, "repaired_sha256"])

    from pyspark.sql.pandas.types import to_arrow_type

    id_type = to_arrow_type(turns.schema[id_col].dataType)
    return turns.select(id_col, "role", "text").mapInArrow(run, f"`{id_col}` {turns.schema[id_col].dataType.simpleString()}, repaired_sha256 string")
