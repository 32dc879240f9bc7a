"""Conversations with legal turns at the least cost, as text for training.

Legal conversations open with an optional system message, then alternate
between user and assistant, who has the last word.  Real logs break this.
Dynamic programming over the automaton of legal turns finds the cheapest
repair: merge a turn into the message before it, give it another role, or put
an empty message in between.

A conversation may be of any length.  It is cut into fragments, and the costs
of a fragment for every state before and after it form a small table.  These
tables fix the states at the cuts, and each fragment is then repaired alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import new_run_dir

ROLES = ("system", "user", "assistant")
# State: the role of the last message, or 3 before the first.
START, LAST = 3, 2
FOLLOWS = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, INSERT, RELABEL, NAME = 1.0, 2.0, 3.0, 0.5
ALIASES = {"human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant",
           "model": "assistant"}
FRAGMENT_TURNS, FRAGMENT_CHARS = 1000, 4 << 20

Step = tuple[int, bool, tuple[int, ...]]  # role given, merged, empty messages before


def _ways(state: int, role: int) -> tuple[int, ...] | None:
    """The fewest messages to put between ``state`` and a message of ``role``."""
    routes = [()]
    for _ in range(4):
        for route in routes:
            if role in FOLLOWS[route[-1] if route else state]:
                return route
        routes = [(*r, q) for r in routes for q in FOLLOWS[r[-1] if r else state]]
    return None


def _table(role: int | None) -> tuple[np.ndarray, dict[tuple[int, int], Step]]:
    """Cost and way from each state to each for a turn of ``role``, None if unknown."""
    costs, steps = np.full((4, 4), np.inf), {}
    for state in range(4):
        for given in range(3):
            label = 0.0 if given == role else NAME if role is None else RELABEL
            between = _ways(state, given)
            options = [(label + INSERT * len(between), (given, False, between))] \
                if between is not None else []
            if given == state:
                options.append((label + MERGE, (given, True, ())))
            if options:
                costs[state, given], steps[state, given] = min(options, key=lambda o: o[0])
    return costs, steps


TABLES = {role: _table(role) for role in (0, 1, 2, None)}


def role_number(name: str | None) -> int | None:
    name = (name or "").strip().lower()
    name = ALIASES.get(name, name)
    return ROLES.index(name) if name in ROLES else None


def fragment_costs(roles: list[int | None]) -> np.ndarray:
    """Least cost from every state before the turns to every state after."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + TABLES[role][0][None]).min(axis=1)
    return total


def route(tables: list[np.ndarray]) -> tuple[float, list[int]]:
    """Cost of a whole conversation and the states at the ends of its fragments."""
    reached, back = [np.where(np.arange(4) == START, 0.0, np.inf)], []
    for table in tables:
        options = reached[-1][:, None] + table
        back.append(options.argmin(axis=0))
        reached.append(options.min(axis=0))
    # The assistant speaks last; an empty answer is added to a last user turn.
    end = reached[-1] + np.array([2 * INSERT, INSERT, 0.0, np.inf])
    states = [int(end.argmin())]
    for choice in reversed(back):
        states.append(int(choice[states[-1]]))
    return float(end.min()), states[::-1]


def repair(roles: list[int | None], enter: int, leave: int) -> list[Step]:
    """The cheapest steps for some turns between two given states."""
    reached, back = np.where(np.arange(4) == enter, 0.0, np.inf), []
    for role in roles:
        options = reached[:, None] + TABLES[role][0]
        back.append(options.argmin(axis=0))
        reached = options.min(axis=0)
    steps, state = [], leave
    for role, choice in zip(reversed(roles), reversed(back), strict=True):
        before = int(choice[state])
        steps.append(TABLES[role][1][before, state])
        state = before
    return steps[::-1]


def render(steps: list[Step], texts: list[str | None], enter: int, last: bool) -> str:
    """Messages between markers; markers inside a text are broken up."""
    out = []

    def open_message(role: int, closing: bool) -> None:
        out.append(("<|im_end|>\n" if closing else "") + f"<|im_start|>{ROLES[role]}\n")

    state = enter
    for (role, merged, between), text in zip(steps, texts, strict=True):
        for empty in (*between, *(() if merged else (role,))):
            open_message(empty, state != START)
            state = empty
        out.append("\n" * merged + (text or "").replace("<|im_", "<| im_"))
    if last:
        for role in range(state + 1, LAST + 1):
            open_message(role, True)
        out.append("<|im_end|>\n")
    return "".join(out)


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv, fragment, n_turns, cost, text``: repaired conversations as text.

    A conversation's text is that of its fragments in order; only one with
    over 1,000 turns, or very long ones, has several.  ``cost`` is that of the
    whole conversation.  Turns are ordered by ``turn_col``, nulls first, then
    by role and text; a turn delivered twice counts once.  An unknown or null
    role takes the one that fits best, a null text is empty, and turns without
    a conversation id form one conversation.
    """
    spark = turns.sparkSession
    conv_type = turns.schema[conv_col].dataType.simpleString()
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.col(role_col).alias("role"), F.col(text_col).alias("text")).distinct()
    tie = F.xxhash64("role", "text")
    schema = (f"conv {conv_type}, part int, number int, roles array<string>, "
              "texts array<string>, costs array<double>")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), 0
        current, roles, texts, chars = None, [], [], 0

        def fragment():
            costs = fragment_costs([role_number(r) for r in roles]).ravel()
            return pa.RecordBatch.from_arrays(
                [pa.array([current], conv_arrow), pa.array([part], pa.int32()),
                 pa.array([number], pa.int32()), pa.array([roles], pa.list_(pa.string())),
                 pa.array([texts], pa.list_(pa.string())), pa.array([costs])],
                ["conv", "part", "number", "roles", "texts", "costs"])

        for batch in batches:
            conv_arrow = batch.schema.field("conv").type
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv", "role", "text")),
                                        strict=True):
                if roles and (conv != current or len(roles) >= FRAGMENT_TURNS
                              or chars >= FRAGMENT_CHARS):
                    yield fragment()
                    number, roles, texts, chars = number + 1, [], [], 0
                current = conv
                roles.append(role)
                texts.append(text)
                chars += len(text or "")
        if roles:
            yield fragment()

    path = new_run_dir(spark, "chat_fragments")
    (rows.repartitionByRange("conv", "turn", tie).sortWithinPartitions("conv", "turn", tie)
     .mapInArrow(cut, schema).write.parquet(path))
    fragments = spark.read.schema(schema).parquet(path)

    def plan(batches):
        for batch in batches:
            out = []
            for parts in batch["tables"].to_pylist():
                cost, states = route([np.array(p["costs"]).reshape(4, 4) for p in parts])
                out += [(p["part"], p["number"], i, i == len(parts) - 1, cost, states[i],
                         states[i + 1]) for i, p in enumerate(parts)]
            columns = zip(*out, strict=True)
            types = (pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.float64(), pa.int32(),
                     pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["part", "number", "fragment", "last", "cost", "enter", "leave"])

    # A thousand turns are one small table here, so long conversations fit.
    routes = (fragments.groupBy("conv")
              .agg(F.sort_array(F.collect_list(F.struct("part", "number", "costs"))).alias("tables"))
              .select("tables").mapInArrow(plan, "part int, number int, fragment int, last boolean, "
                                                 "cost double, enter int, leave int"))
    result = f"`{conv_col}` {conv_type}, fragment int, n_turns int, cost double, text string"

    def write(batches):
        for batch in batches:
            rows = batch.to_pylist()
            texts = []
            for r in rows:
                steps = repair([role_number(x) for x in r["roles"]], r["enter"], r["leave"])
                texts.append(render(steps, r["texts"], r["enter"], r["last"]))
            yield pa.RecordBatch.from_arrays(
                [batch["conv"], batch["fragment"],
                 pa.array([len(r["roles"]) for r in rows], pa.int32()), batch["cost"],
                 pa.array(texts, pa.string())],
                [conv_col, "fragment", "n_turns", "cost", "text"])

    return (fragments.drop("costs").join(routes, ["part", "number"])
            .select("conv", "fragment", "roles", "texts", "cost", "enter", "leave", "last")
            .mapInArrow(write, result))
