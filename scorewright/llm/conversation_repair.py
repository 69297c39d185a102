"""Repair the structure of conversations: the cheapest edits after which the roles alternate.

A conversation has the right structure if its role initials read ``(s?(ua)+)?``: perhaps a system
turn, then pairs of a user and an assistant turn; or nothing at all.

What an edit costs depends only on each turn's role and fault, so a conversation is reduced to a
signature with a letter per turn. Signatures that end alike share the end of their automaton:
sorted by their reversed text, each next one only adds the nodes in which it differs. A node holds,
for each state of the grammar, the cost to go and the best edits from there, as a link to those of
the node after it. So everything is computed once per node, for all conversations that reach it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.workspace import stored

SPACES = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: A turn that must be deleted, whatever its role; other letters are role initials, in upper case
#: if the turn is truncated.
MUST_DELETE, OTHER_ROLE = "x", "o"

ROLES = {"u": "user", "a": "assistant"}
#: What may follow each state of the grammar; a state is the last role initial, or "" at the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: The one role that an edited or new turn can have in each state.
NEEDED = {state: roles[-1] for state, roles in FOLLOWS.items()}
COMPLETE = ("", "a")

REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal"]
COUNTS = ", ".join(f"{c} long" for c in REPORT)


class Best(NamedTuple):
    """The least cost from a node and state to the end, its first edit, and what comes after."""

    cost: float
    edit: str
    rest: Best | None


def node_before(letter: str | None, after: dict[str, Best]) -> dict[str, Best]:
    """The best edits in each state for a turn and all after it; for the end if letter is None.

    Two best ways from one state never begin with the same edit, so ties are settled by it.
    """
    best = {}
    for state in FOLLOWS:
        ways = []
        if letter is None:
            ways.append(Best(0 if state in COMPLETE else float("inf"), "", None))
        else:
            ways.append(Best(DELETE_COST + after[state].cost, DELETE, after[state]))
            if letter != MUST_DELETE:
                extra, role = TRUNCATED_COST if letter.isupper() else 0, letter.lower()
                needed = after[NEEDED[state]]
                ways.append(Best(REROLE_COST + extra + needed.cost, REROLE, needed))
                if role in FOLLOWS[state]:
                    ways.append(Best(extra + after[role].cost, KEEP, after[role]))
        best[state] = min(ways, key=lambda w: w[:2])
    # Inserts stay at the node. More than two in a row would come back to the same state.
    u, a = best["u"], best["a"]
    best["u"] = min(u, Best(INSERT_COST + a.cost, INSERT, a), key=lambda w: w[:2])
    best["a"] = min(a, Best(INSERT_COST + u.cost, INSERT, u), key=lambda w: w[:2])
    for state in ("", "s"):
        best[state] = min(best[state], Best(INSERT_COST + best["u"].cost, INSERT, best["u"]),
                          key=lambda w: w[:2])
    return best


def cheapest_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(signature, cost, audit) of signatures sorted by their reversed text."""
    nodes, before = [node_before(None, {})], ""
    for batch in batches:
        costs, audits = [], []
        for signature in batch.column("signature").to_pylist():
            ending = signature[::-1]
            same = 0
            while same < min(len(ending), len(before)) and ending[same] == before[same]:
                same += 1
            del nodes[same + 1:]
            for letter in ending[same:]:
                nodes.append(node_before(letter, nodes[-1]))
            before, step, edits = ending, nodes[-1][""], []
            costs.append(int(step.cost))
            while step is not None:
                edits.append(step.edit)
                step = step.rest
            audits.append("".join(edits))
        yield pa.record_batch({"signature": batch.column("signature"), "cost": pa.array(costs, pa.int64()),
                               "audit": pa.array(audits, pa.string())})


def find_faults(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The faults and the signature of each conversation, from turns sorted by conversation."""
    kind = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in REPORT],
                      ("signature", pa.string())])
    names = ("conv_id", "turn", "initial", "is_blank", "is_cut", "content")
    now, letters, out = None, [], []
    for batch in batches:
        for conv_id, turn, initial, is_blank, is_cut, content in zip(
                *(batch.column(n).to_pylist() for n in names)):
            if now is None or conv_id != now["conv_id"]:
                if now is not None:
                    out.append({**now, "signature": "".join(letters)})
                now, letters = {"conv_id": conv_id, **dict.fromkeys(REPORT, 0)}, []
                seen, last_turn, last_role = set(), None, None
            if turn is not None:
                if last_turn is not None and turn != last_turn:
                    now["gaps"] += turn - last_turn - 1
                last_turn = turn
            if last_role is not None and last_role + initial not in ("su", "ua", "au"):
                now["illegal"] += 1
            last_role = initial
            role = initial if initial in ("s", "u", "a") else OTHER_ROLE
            if is_blank or content in seen:
                now["blank" if is_blank else "duplicate"] += 1
                role = MUST_DELETE
            elif is_cut:
                now["truncated"] += 1
                role = role.upper()
            seen.add(content)
            letters.append(role)
        yield pa.RecordBatch.from_pylist(out, kind)
        out = []
    if now is not None:
        yield pa.RecordBatch.from_pylist([{**now, "signature": "".join(letters)}], kind)


def edited(audit: str, turns: list[tuple[str, str]]) -> list[dict]:
    """Apply the edits to the turns (role, text) of a conversation."""
    state, out, given = "", [], iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(given)
        if edit != DELETE:
            role = role if edit == KEEP else ROLES[NEEDED[state]]
            state = role[0]
            out.append({"role": role, "text": text})
    return out


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conv_id, turns) from rows sorted by conversation: first its audit, then its turns."""
    kind = pa.schema([("conv_id", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(
        pa.struct([("role", pa.string()), ("text", pa.string())])))])
    now, turns = None, []

    def result() -> dict:
        return {"conv_id": now[0], "audit": now[1], "turns": edited(now[1], turns)}

    for batch in batches:
        out = []
        for conv_id, audit, role, text in zip(
                *(batch.column(n).to_pylist() for n in ("conv_id", "audit", "role", "text"))):
            if audit is None:
                turns.append((role, text))
            else:
                if now is not None:
                    out.append(result())
                now, turns = (conv_id, audit), []
        yield pa.RecordBatch.from_pylist(out, kind)
    if now is not None:
        yield pa.RecordBatch.from_pylist([result()], kind)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Find the faults of every conversation and repair it by the cheapest edits.

    turns: (conv_id, turn, role, text), in the order of ``turn``, null first, and within a turn
    by content. A null role or text counts as one space; rows without a conv_id are
    left out. ``conversations`` (conv_id, no row twice) may name conversations without turns.

    A turn has one fault at most, the first of: blank, without any text; duplicate, like an
    earlier turn in role and text; truncated, not ending in a full stop, exclamation or question
    mark. Keeping a turn costs 0, making it a user or assistant turn 3, deleting it 4, which
    blank and duplicate turns must be, and a new empty turn 3. Each truncated turn that stays
    adds 3. Of equal costs, the edits whose letters (K, R, D, I) come first in ASCII are taken.

    Returns a row per conversation: conv_id; gaps, the numbers missing between its turns; blank,
    duplicate, truncated, how many turns have each fault; illegal, neighbours whose roles may not
    follow each other; cost; audit, a letter per edit; turns, the repaired (role, text). One
    without turns has zeros and no edits. A conversation is repaired as a whole by one task.
    """
    job = "conversation-repair"
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        role.alias("role"), text.alias("text"))
    rows = rows.withColumn("content", F.md5(F.concat(
        F.length("role").cast("string"), F.lit(":"), "role", "text")))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "content"]
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    found = rows.select("conv_id", "turn", "content", F.left("role", F.lit(1)).alias("initial"),
                        (end == "").alias("is_blank"), (~end.isin(".", "!", "?")).alias("is_cut"))
    found = stored(found.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(
        find_faults, f"conv_id long, {COUNTS}, signature string"), job)
    ending = F.reverse("signature")
    plans = stored(found.select("signature").distinct().repartitionByRange(ending)
                   .sortWithinPartitions(ending)
                   .mapInArrow(cheapest_edits, "signature string, cost long, audit string"), job)
    report = stored(found.join(plans, "signature").drop("signature"), job)
    audits = report.select("conv_id", F.lit(0).alias("part"), "audit")
    repaired = (audits.unionByName(rows.withColumn("part", F.lit(1)), allowMissingColumns=True)
                .repartition("conv_id").sortWithinPartitions("conv_id", "part", *order[1:])
                .select("conv_id", "audit", "role", "text")
                .mapInArrow(apply_edits, "conv_id long, audit string, "
                            "turns array<struct<role:string,text:string>>"))
    result = report.drop("audit").join(repaired, "conv_id")
    if conversations is not None:
        empty = conversations.join(report, "conv_id", "left_anti").where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"),
            *[F.lit(0).cast("long").alias(c) for c in (*REPORT, "cost")], F.lit("").alias("audit"),
            F.array().cast("array<struct<role:string,text:string>>").alias("turns"))
        result = result.unionByName(empty)
    return result
