"""Find structural faults in conversations and repair them with the cheapest edits.

A sound conversation is an optional system message followed by pairs of a user
and an assistant message, or nothing at all.  Rows may be kept (free), given
another role (3), deleted (4) or inserted without text (3); a cut-off message
that stays costs 3 more.  Blank and repeated messages must go.

Each conversation becomes a string with one letter for the role and fault of
every row.  Letters that often stand together are replaced by grammar rules.
A rule has one matrix: for every way to enter and leave its rows, the least
cost and the edits that reach it.  It is computed once, from the matrices of
the rule's two halves, and serves all conversations that contain the rule.

Texts do not take part in that search.  They are shuffled once, when the edits
are applied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

SPACES = " \t\n\v\f\r"
# Turns whose rows are put in order together; longer conversations are handled in several such parts.
PART_TURNS = 4096

ROLES = "sua"  # system, user, assistant; any other role counts as a fourth kind
FAULTS = ("none", "truncated", "blank", "duplicate")
FIRST_LETTER = ord("A")  # letters are numbered by role, then fault

RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends with so far
CLOSED = (START, ASSISTANT)

# An edit string is kept as nested pairs and only joined when two of equal cost are compared.
Rope = str | tuple
Cell = tuple[int, Rope] | None
Matrix = list[list[Cell]]


def joined(rope: Rope) -> str:
    """The edits of a rope as one string."""
    parts, open_parts = [], [rope]
    while open_parts:
        part = open_parts.pop()
        if isinstance(part, tuple):
            open_parts += (part[1], part[0])
        else:
            parts.append(part)
    return "".join(parts)


def better(a: Cell, b: Cell) -> Cell:
    """The cheaper of two ways, or the one whose edits sort first."""
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return a if a[0] < b[0] else b
    return a if joined(a[1]) <= joined(b[1]) else b


def product(left: Matrix, right: Matrix) -> Matrix:
    """The best ways through the rows of ``left`` and then those of ``right``."""
    result: Matrix = []
    for row in left:
        best: list[Cell] = [None] * 4
        for middle, first in enumerate(row):
            if first is not None:
                for end, second in enumerate(right[middle]):
                    if second is not None and (best[end] is None or first[0] + second[0] <= best[end][0]):
                        best[end] = better(best[end], (first[0] + second[0], (first[1], second[1])))
        result.append(best)
    return result


def follower(state: int) -> int:
    """The role that an inserted or renamed message takes."""
    return ASSISTANT if state == USER else USER


def insertions() -> Matrix:
    """Nothing, one or two inserted messages."""
    matrix: Matrix = [[None] * 4 for _ in range(4)]
    for state in range(4):
        once = follower(state)
        for end, cell in ((state, (0, "")), (once, (INSERT, "I")), (follower(once), (2 * INSERT, "II"))):
            matrix[state][end] = better(matrix[state][end], cell)
    return matrix


def letter_matrix(letter: int) -> Matrix:
    """The ways through one row, with insertions before it."""
    role, fault = divmod(letter, len(FAULTS))
    edits: Matrix = [[None] * 4 for _ in range(4)]
    for state in range(4):
        edits[state][state] = (DELETE, "D")
        if FAULTS[fault] in ("none", "truncated"):
            extra = CUT_OFF if FAULTS[fault] == "truncated" else 0
            then = follower(state)
            edits[state][then] = better(edits[state][then], (RENAME + extra, "R"))
            if role == then - 1 or role == 0 and state == START:
                edits[state][role + 1] = better(edits[state][role + 1], (extra, "K"))
    return product(insertions(), edits)


class Grammar:
    """Rules over role and fault letters, each with its matrix; shared by all conversations of a task."""

    def __init__(self) -> None:
        self.matrices = [letter_matrix(letter) for letter in range((len(ROLES) + 1) * len(FAULTS))]

    def compress(self, strings: list[str]) -> list[np.ndarray]:
        """Replace the most frequent pair of symbols by a new rule until no pair occurs twice."""
        text = np.frombuffer("\0".join(strings).encode(), np.uint8).astype(np.int64)
        symbols = np.where(text == 0, -1, text - FIRST_LETTER)
        while len(symbols) > 1:
            left, right = symbols[:-1], symbols[1:]
            size = len(self.matrices)
            pairs = np.where((left >= 0) & (right >= 0), left * size + right, -1)
            found, counts = np.unique(pairs[pairs >= 0], return_counts=True)
            if not len(found) or counts.max() < 2:
                break
            pair = int(found[counts.argmax()])
            at = np.flatnonzero(pairs == pair)
            first, second = divmod(pair, size)
            if first == second:  # of a run of overlapping pairs, take every other one
                run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            self.matrices.append(product(self.matrices[first], self.matrices[second]))
            symbols[at] = size
            symbols = np.delete(symbols, at + 1)
        ends = np.flatnonzero(symbols == -1)
        return np.split(symbols, ends)

    def solve(self, strings: list[str]) -> list[tuple[int, str]]:
        """The least cost and the edits for each string of letters."""
        last = insertions()
        results = []
        for symbols in self.compress(strings):
            row = [self.matrices[s] for s in symbols.tolist() if s >= 0]
            while len(row) > 1:  # halves meet halves, so long conversations do not copy their edits again and again
                row = [product(*row[i:i + 2]) if i + 1 < len(row) else row[i] for i in range(0, len(row), 2)]
            ways = product(row[0], last)[START] if row else last[START]
            best = None
            for state in CLOSED:
                best = better(best, ways[state])
            results.append((best[0], joined(best[1])))
        return results


def cheapest_edits(letters: Column) -> Column:
    """``cost`` and ``audit`` (the initials of the edits in order) for a column of letter strings."""
    @F.pandas_udf("cost long, audit string")
    def solve(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            distinct = batch.unique().tolist()
            solved = dict(zip(distinct, Grammar().solve(distinct)))
            yield pd.DataFrame([solved[s] for s in batch], columns=["cost", "audit"])

    return solve(letters)


def _content(rows: DataFrame) -> DataFrame:
    """The rows with ``role`` and ``text`` (null as one space) and the digest that stands for the text."""
    return (rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
            .withColumn("digest", F.unhex(F.sha2("text", 256))))


ROW_ORDER = ("turn", "role", "digest")  # null turns first


def diagnose(rows: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Rows are taken by turn, null turns first; rows of one turn by
    role and then in a fixed order of their texts.  A null role or text counts
    as one space.  Returns ``conv_id``, ``gaps`` (turn numbers missing between
    the first and the last), the number of ``blank``, ``duplicate`` and
    ``truncated`` rows, ``illegal`` (neighbours whose roles may not follow each
    other), ``cost`` and ``audit``: the initials of the cheapest edits Keep,
    Rerole, Delete and Insert, the alphabetically first of equally cheap ones.

    Repeated rows are counted before they are shuffled, and a conversation is
    put in order in parts.  Only its letters, one per row, ever come together.
    """
    last = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    marked = (_content(rows)
              .select("conv_id", "turn", "role", "digest",
                      F.when(last == "", 2).when(~last.isin(".", "!", "?"), 1).otherwise(0).alias("fault"))
              .groupBy("conv_id", "turn", "role", "digest", "fault").agg(F.count(F.lit(1)).cast("int").alias("copies")))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    kind = F.coalesce(F.nullif(F.instr(F.lit(ROLES), F.substring("role", 1, 1)), F.lit(0)), F.lit(len(ROLES) + 1)) - 1
    kind = F.when(F.col("role") == "", len(ROLES)).otherwise(kind)

    def letter(fault: Column) -> Column:
        return F.char(F.lit(FIRST_LETTER) + kind * len(FAULTS) + fault)

    again = F.when(F.col("fault") == 2, 2).otherwise(3)
    parts = (marked.withColumn("seen", F.row_number().over(same) > 1)
             .select("conv_id", F.floor(F.col("turn") / PART_TURNS).alias("part"), *ROW_ORDER,
                     F.concat(letter(F.when(F.col("seen"), again).otherwise(F.col("fault"))),
                              F.repeat(letter(again), F.col("copies") - 1)).alias("letters"))
             .groupBy("conv_id", "part")
             .agg(F.sort_array(F.collect_list(F.struct(*ROW_ORDER, "letters"))).alias("rows"))
             .select("conv_id", "part", F.array_join("rows.letters", "").alias("letters"),
                     F.array_min("rows.turn").alias("low"), F.array_max("rows.turn").alias("high"),
                     F.size(F.array_distinct(F.filter("rows.turn", lambda t: t.isNotNull()))).alias("turns")))
    whole = (parts.groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("part", "letters"))).alias("parts"),
                  F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"))
             .select("conv_id", "gaps", F.array_join("parts.letters", "").alias("letters")))

    def letters_of(faults: tuple[str, ...], roles: str = ROLES + "-") -> str:
        return "".join(chr(FIRST_LETTER + r * len(FAULTS) + f) for r, role in enumerate(ROLES + "-") if role in roles
                       for f, fault in enumerate(FAULTS) if fault in faults)

    def rows_with(fault: str) -> Column:
        return F.regexp_count("letters", F.lit(f"[{letters_of((fault,))}]")).cast("long").alias(fault)

    roles = F.translate("letters", "".join(letters_of(FAULTS, r) for r in ROLES + "-"),
                        "".join(r * len(FAULTS) for r in ROLES + "-"))
    legal = F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    return (whole.withColumn("edits", cheapest_edits(F.col("letters")))
            .select("conv_id", "gaps", rows_with("blank"), rows_with("duplicate"), rows_with("truncated"),
                    (F.length("letters") - 1 - legal).cast("long").alias("illegal"), "edits.cost", "edits.audit"))


def repair(rows: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """The repaired conversations as rows: ``conv_id``, ``position`` (from 0), ``role`` and ``text``.

    ``diagnosis`` is what ``diagnose`` returned for the same rows.  Rows of a
    conversation stand together and in order within a partition.  A task reads
    them one after the other and never holds a whole conversation.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation = audit = None
        step = position = 0
        state = START
        for batch in batches:
            found = []

            def put(role: str, text: str) -> None:
                nonlocal position
                found.append((conversation, position, role, text))
                position += 1

            def insert() -> None:
                nonlocal step, state
                while audit[step:step + 1] == "I":
                    state = follower(state)
                    put("assistant" if state == ASSISTANT else "user", "")
                    step += 1

            for conv, own_audit, role, text in zip(*(batch.column(name).to_pylist()
                                                     for name in ("conv_id", "audit", "role", "text"))):
                if own_audit is not None:
                    conversation, audit, step, position, state = conv, own_audit, 0, 0, START
                else:
                    edit = audit[step]
                    step += 1
                    if edit == "R":
                        state = follower(state)
                        put("assistant" if state == ASSISTANT else "user", text)
                    elif edit == "K":
                        state = ROLES.index(role[0]) + 1
                        put(role, text)
                insert()
            columns = list(zip(*found)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["conv_id", "position", "role", "text"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    types = [to_arrow_type(rows.schema["conv_id"].dataType), pa.int64(), pa.string(), pa.string()]
    edits = diagnosis.select("conv_id", F.col("audit"))
    ordered = (_content(rows).unionByName(edits, allowMissingColumns=True).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("audit").isNull(), *ROW_ORDER))
    return (ordered.select("conv_id", "audit", "role", "text")
            .mapInArrow(run, f"conv_id {kind}, position long, role string, text string"))


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """Per conversation, the SHA-256 digest of its ``role:text`` lines, read as ``repair`` returns them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest = None, None
        for batch in batches:
            done = []
            for conv, position, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if position == 0:
                    if digest is not None:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest = conv, hashlib.sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            yield out(done)
        if digest is not None:
            yield out([(conversation, digest.hexdigest())])

    def out(done: list[tuple]) -> pa.RecordBatch:
        ids, digests = zip(*done) if done else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(digests, pa.string())],
                                          names=["conv_id", "sha256"])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    id_type = to_arrow_type(repaired.schema["conv_id"].dataType)
    return repaired.mapInArrow(run, f"conv_id {kind}, sha256 string")
