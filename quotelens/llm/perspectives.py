"""Chat training texts from multi-party dialogues: one rendering for every speaker's point of view."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"
PART, CONTEXT = 256, 64
SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
VIEW_ARROW = pa.schema([("conv_id", pa.int64()), ("speaker", pa.string()), ("part", pa.int64()), ("text", pa.string()), ("trained", pa.list_(SPAN))])
VIEW_SCHEMA = "conv_id long, speaker string, part long, text string, trained array<struct<start int, end int>>"


def render(turns: list[dict], speaker: str, narrators: tuple[str, ...]) -> tuple[str, list[dict]]:
    """The dialogue with ``speaker`` as assistant, and the character spans that a model should learn: the speaker's words and their end marks.

    Turns marked as ``context`` are rendered alike, but not learned.
    """
    out, at, trained = [], 0, []
    for turn in turns:
        role, words = turn["role"], turn["text"] or ""
        # A message that holds a mark must not be able to begin or end a turn.
        words = words.replace("<|", "< |")
        if role == speaker:
            head = "assistant"
        elif role in narrators:
            head = role
        else:
            # Nor must a name, which also has to stay on its line.
            name = " ".join(role.replace("<|", "< |").split()) if role else ""
            head = f"user name={name}" if name else "user"
        head, body = f"{BEGIN}{head}\n", f"{words}{END}"
        if role == speaker and not turn.get("context"):
            trained.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out.append(f"{head}{body}\n")
        at += len(out[-1])
    return "".join(out), trained


def speaker_views(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", narrators: tuple[str, ...] = ("system",)) -> DataFrame:
    """For every participant of every conversation: conv_id, speaker, part, text and trained.

    In ``text`` the speaker is the assistant and all others are users with
    their names; ``trained`` holds the spans of the speaker's own turns, the
    only ones that should count for the loss. Narrators, such as system
    messages, keep their role in every view and have none of their own.

    Conversations are rendered in parts of 256 turn numbers, so that one of
    any length stays in bounded rows; every speaker gets every part. A later
    part opens with the turns of the 64 numbers before it, as context that
    isn't trained on. Turns
    with equal numbers follow each other by role and text; turns without a
    number form a last part (null). A turn without a role is a nameless
    user's, a null text is empty. Conversations without an id are one.
    """
    rows = conversations.select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    speakers = rows.where(F.col("role").isNotNull() & ~F.col("role").isin(*narrators)).select(F.col("conv_id").alias("_conv"), F.col("role").alias("speaker")).distinct()
    own = F.floor(F.col("turn") / PART)
    places = F.array(F.struct(own.alias("part"), F.lit(False).alias("context")), F.struct((own + 1).alias("part"), F.lit(True).alias("context")))
    placed = rows.withColumn("place", F.explode(F.when(F.pmod("turn", F.lit(PART)) >= PART - CONTEXT, places).otherwise(F.slice(places, 1, 1))))
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "place.context")))
    parts = placed.groupBy("conv_id", F.col("place.part").alias("part")).agg(turns.alias("turns")).where(F.exists("turns", lambda t: ~t["context"]))

    def views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rendered = [render(turns.as_py(), speaker.as_py(), narrators) for turns, speaker in zip(batch.column("turns"), batch.column("speaker"))]
            texts, trained = [pa.array([r[i] for r in rendered], VIEW_ARROW.types[3 + i]) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.select(["conv_id", "speaker", "part"]).columns, texts, trained], schema=VIEW_ARROW)

    joined = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv"))).select("conv_id", "speaker", "part", "turns")
    return joined.mapInArrow(views, VIEW_SCHEMA)
