"""Repair conversations whose turns are blank, repeated, cut off or out of order, at the least cost.

A repaired conversation may begin with a system turn, and users and assistants
take turns in it. Each turn is kept, given another role or deleted, and
empty turns may be inserted. These edits are the edges of an acyclic graph: its nodes
say which turn comes next and who spoke last. A path weighs one whole number. The high
digits are its cost. The low ones spell its edits, one digit each from the left, and end in
zeros. So the least number is the cheapest repair, and of equally cheap ones the
first in alphabetical order.

Conversations can be of any length. Their turns are dealt into stretches, and
each turn is known by one letter when the edits are chosen. Numbers span a block of
turns: at its end only costs go on, since two paths that part in a block differ in its digits.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpress.llm.digests import joined_digests
from cellpress.llm.steps import written
from cellpress.workspace import run_root


class Costs(NamedTuple):
    """What edits cost, and what a turn costs that is cut off and stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


COSTS = Costs()

FINE, BLANK, DUPLICATE, TRUNCATED = range(4)

#: First letters of roles; any other role comes last.
ROLES = "sua"

#: Turn numbers in a stretch, and turns in a block.
STRETCH, BLOCK = 4096, 128

#: Edits by their digits from 1.
EDITS = "DIKR"

_WHITE = " \t\n\x0b\x0c\r"
_DIGIT = 3
_NEVER = 1 << 40
_LEAST = -(1 << 63)


def turn_code(role: str, fault: int) -> str:
    """A turn as one letter: the first letter of its role, and its fault."""
    return chr(65 + 4 * (ROLES + role[:1]).index(role[:1]) + fault) if role[:1] in ROLES and role else chr(77 + fault)


def _read_code(code: str) -> tuple[str, int]:
    role, fault = divmod(ord(code) - 65, 4)
    return (ROLES + "?")[role], fault


def _next_role(last: str) -> str:
    return "a" if last == "u" else "u"


def _block_weights(block: str, ends: dict[str, int], costs: Costs, last_block: bool) -> dict[str, int]:
    """The weight of the cheapest repair from the start of a block on, for each role that may have come before.

    ``ends`` has the costs behind the block.
    """
    # Between two turns at most two are inserted; more would lead back to the same role.
    width = _DIGIT * (3 * len(block) + 2)
    letters = (1 << width) - 1
    top = {edit: i + 1 << width - _DIGIT for i, edit in enumerate(EDITS)}

    def ahead(edit: str, cost: int, rest: int) -> int:
        return (rest >> width) + cost << width | top[edit] | (rest & letters) >> _DIGIT

    def with_inserts(rest: dict[str, int]) -> dict[str, int]:
        for _ in range(2):
            rest = {last: min(w, ahead("I", costs.insert, rest[_next_role(last)])) for last, w in rest.items()}
        return rest

    best = {last: cost << width for last, cost in ends.items()}
    if last_block:
        best = with_inserts(best)
    for code in reversed(block):
        role, fault = _read_code(code)
        now = {}
        for last, rest in best.items():
            choices = [ahead("D", costs.delete, rest)]
            if fault not in (BLANK, DUPLICATE):
                stays = costs.truncated if fault == TRUNCATED else 0
                if role == _next_role(last) or role == "s" and not last:
                    choices.append(ahead("K", stays, best[role]))
                choices.append(ahead("R", stays + costs.rerole, best[_next_role(last)]))
            now[last] = min(choices)
        best = with_inserts(now)
    return best


def cheapest_edits(codes: str, costs: Costs = COSTS) -> tuple[int, list[list[str]]]:
    """The least cost of a conversation's repair, and the edits up to and with each turn (the last has those after it too).

    ``codes`` has a letter for each turn, see ``turn_code``. An edit is D, K, or R or I for a user; for an assistant r or i.
    """
    blocks = [codes[i:i + BLOCK] for i in range(0, len(codes), BLOCK)]
    solved, ends = [], {"": 0, "s": _NEVER, "u": _NEVER, "a": 0}
    for block in reversed(blocks):
        best = _block_weights(block, ends, costs, not solved)
        width = _DIGIT * (3 * len(block) + 2)
        solved.append((best, width))
        ends = {last: w >> width for last, w in best.items()}
    cost, last, edits = ends[""], "", [[]]
    at = 0
    for best, width in reversed(solved):
        weight = best[last]
        for shift in range(width - _DIGIT, -1, -_DIGIT):
            if not (digit := weight >> shift & 7):
                break
            edit = EDITS[digit - 1]
            if edit in "IR":
                last = _next_role(last)
                edits[-1].append(edit.lower() if last == "a" else edit)
            else:
                edits[-1].append(edit)
                last = _read_code(codes[at])[0] if edit == "K" else last
            if edit != "I":
                at += 1
                edits.append([])
    # What follows the last turn is its own.
    after = edits.pop()
    if edits:
        edits[-1] += after
    return cost, edits


def _turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``conv, at, said, stretch`` of each turn with its number, role and text. Turns without a number come first."""
    turn = F.col(f"`{turn_col}`").cast("bigint")
    rows = turns.select(F.struct(F.col(f"`{id_col}`").alias("id")).alias("conv"), turn.alias("turn"), *[
        F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" ")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])
    digest = F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"))
    # Turns without a number are dealt by their digests, which also are their order.
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.conv(F.substring(digest, 1, 4), 16, 10).cast("bigint") + _LEAST)
    return rows.select("conv", "turn", "role", "text", F.coalesce("turn", F.lit(_LEAST)).alias("at"), F.unhex(digest).alias("said"), stretch.alias("stretch"))


def _stretches(rows: DataFrame) -> DataFrame:
    """``conv, stretch, coded, least, most``: for each stretch its turns in order, as letters, and its turn numbers' range."""
    end = F.rtrim("text", F.lit(_WHITE))
    fault = F.when(end == "", BLANK).when(F.right(end, F.lit(1)).isin(*".!?"), FINE).otherwise(TRUNCATED)
    role = F.lit(len(ROLES))
    for i, letter in enumerate(ROLES):
        role = F.when(F.col("role").startswith(letter), i).otherwise(role)
    rows = rows.select("conv", "stretch", "at", "said", "turn", role.alias("role"), fault.alias("fault"))
    # Rows that are alike in everything become one, with a letter for each of them, so that no key below is hot.
    each = rows.groupBy("conv", "at", "said").agg(F.first("stretch").alias("stretch"), F.first("turn").alias("turn"), F.first("role").alias("role"),
                                                  F.first("fault").alias("fault"), F.count(F.lit(1)).cast("int").alias("times"))
    first = rows.where(F.col("fault") != BLANK).groupBy("conv", "said").agg(F.min("at").alias("at")).withColumn("first", F.lit(True))
    letter = lambda fault: F.char(65 + 4 * F.col("role") + fault)
    again = letter(F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE))
    codes = F.concat(F.when(F.col("first"), letter(F.col("fault"))).otherwise(again), F.repeat(again, F.col("times") - 1))
    each = each.join(first, ["conv", "at", "said"], "left").select("conv", "stretch", "turn", F.struct("at", "said", codes.alias("codes")).alias("coded"))
    return each.groupBy("conv", "stretch").agg(F.sort_array(F.collect_list("coded")).alias("coded"), F.min("turn").alias("least"), F.max("turn").alias("most"))


_REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _planned(stretches: DataFrame, costs: Costs) -> DataFrame:
    """``conv, stretch, edits`` with a string of edits for each turn in ``coded``, and on the first stretch of a conversation its report."""
    plan_type = pa.struct([(n, pa.string() if n == "audit" else pa.int64()) for n in (c.split()[0] for c in _REPORT.split(", "))])

    def plan(batches):
        for batch in batches:
            convs, stretch, edits, reports = [], [], [], []
            for i, parts in enumerate(batch.column(1).to_pylist()):
                codes = "".join("".join(p["codes"]) for p in parts)
                cost, steps = cheapest_edits(codes, costs)
                numbered = [p for p in parts if p["least"] is not None]
                span = max(p["most"] for p in numbered) - min(p["least"] for p in numbered) + 1 if numbered else 0
                roles, faults = zip(*map(_read_code, codes))
                report = {"gaps": span - sum(p["numbers"] for p in numbered), "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE),
                          "truncated": faults.count(TRUNCATED), "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
                          "cost": cost, "audit": "".join("".join(s) for s in steps).upper()}
                at = 0
                for part in parts:
                    convs.append(i)
                    stretch.append(part["stretch"])
                    reports.append(None if at else report)
                    edits.append([])
                    for same in part["codes"]:
                        edits[-1].append("".join("".join(s) for s in steps[at:at + len(same)]))
                        at += len(same)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(convs, pa.int64())), pa.array(stretch, pa.int64()), pa.array(edits, pa.list_(pa.string())),
                                              pa.array(reports, plan_type)], ["conv", "stretch", "edits", "report"])

    conv, numbers = stretches.schema["conv"].dataType.simpleString(), F.size(F.array_distinct("coded.at"))
    part = F.struct("stretch", F.col("coded.codes").alias("codes"), "least", "most", numbers.alias("numbers"))
    parts = stretches.groupBy("conv").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    return parts.mapInArrow(plan, f"conv {conv}, stretch bigint, edits array<string>, report struct<{_REPORT.replace(' ', ':').replace(',:', ',')}>")


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                         costs: Costs = COSTS) -> tuple[DataFrame, DataFrame]:
    """A report with a row for each conversation, and the turns of the repaired ones.

    The report has the id, ``gaps`` (missing turn numbers), ``blank, duplicate, truncated`` (turns by
    their first fault), ``illegal`` (neighbours whose roles can't follow one another), ``cost`` and
    ``audit``, the first letters of all edits: Delete, Insert, Keep, Rerole. Blank turns and those that repeat
    an earlier role and text are always deleted.

    Repaired turns have the id, ``turn, role, text, edit`` and ``place``, which gives their order. Inserted ones have
    no number and an empty text. Turns come in the order of their numbers, those without one first; of equal numbers the
    order is fixed but arbitrary. A null role or text is one space. Null is an id of its own. Of no turns there is no report.
    """
    folder = run_root(turns.sparkSession, "conversation-repair")[0]
    rows = _turns(turns, id_col, turn_col, role_col, text_col)
    stretches = written(_stretches(rows), f"{folder}/stretches")
    plans = written(_planned(stretches, costs), f"{folder}/plans")
    report = plans.where("report is not null").select(F.col("conv.id").alias(id_col), "report.*")

    edits = (stretches.join(plans.select("conv", "stretch", "edits"), ["conv", "stretch"])
             .select("conv", "stretch", F.posexplode(F.arrays_zip("coded.at", "coded.said", "edits")).alias("place", "turn"))
             .select("conv", "stretch", "place", F.col("turn.at").alias("at"), F.col("turn.said").alias("said"), F.translate("turn.edits", "D", "").alias("edits"))
             .where("edits <> ''"))
    # Of rows that are alike in everything, one stays at most.
    once = F.row_number().over(Window.partitionBy("conv", "at", "said").orderBy("turn"))
    edited = (rows.drop("stretch").withColumn("once", once).where("once = 1").join(edits, ["conv", "at", "said"])
              .select("conv", "stretch", "place", "turn", "role", "text", F.posexplode(F.split("edits", "(?<=.)(?=.)")).alias("step", "edit")))
    inserted = F.lower("edit") == "i"
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit").isin("r", "i"), "assistant").otherwise("user")
    return report, edited.select(F.col("conv.id").alias(id_col), F.struct("stretch", "place", "step").alias("place"), F.when(~inserted, F.col("turn")).alias("turn"),
                                 role.alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"), F.upper("edit").alias("edit"))


def repaired_digests(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``conv, sha256``: the id in a struct, and the digest of a repaired conversation's lines, ``role:text``."""
    return joined_digests(repaired.select(F.struct(F.col(f"`{id_col}`").alias("id")).alias("conv"), "place", F.concat("role", F.lit(":"), "text").alias("line")),
                          "conv", "place", "line", "\n")
