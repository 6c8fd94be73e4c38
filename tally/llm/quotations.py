"""Rebuild conversations from messages that quote each other.

Lines that start with ``>`` are quotations, one level per sign. Runs of lines
with the same level form passages; a passage is normalised, hashed and looked
up among the passages that messages wrote themselves. So are its paragraphs,
lines and sentences, for replies that quote only a part. Many messages can write
the same words, such as greetings: a reply answers one that also quoted what
the reply quotes one level deeper, if there is any, and the latest before the
reply. The outermost quotation, of whatever level, names the message that a
reply answers.
Following answers to their start gives each message its conversation and
depth, and the message keeps only its own words.

Built from DataFrame functions only. Authors and quotations of a passage are
walked through in order of time, in slices of time that can run apart, so rows
never multiply and no passage is too common.

Defined cases: null texts have no words of their own and quote nothing;
quotations without an earlier author are ignored; a short part of a message
counts only beside a deeper quotation, a short whole message always; a message that answers nothing starts a conversation; messages
with the same id are one message, the smallest by time and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.staging import Stage

#: Words or letters that a part of a passage needs to identify its author by itself.
MIN_WORDS, MIN_LETTERS = 4, 20
SENTENCE_END = r"(?<=[.!?])\s+|(?<=[。！？])"
#: Slices of about equally many messages, by time.
SLICES = 64
QUOTE = r"^[ \t]*((?:>[ \t]?)+)"


def let(value: Column, body) -> Column:
    """``body`` over ``value``, computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def passages(text: Column) -> Column:
    """Runs of lines with the same quotation level, in order: structs of ``level`` and ``words``."""
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 1), "[^>]", ""))
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\r?\n"),
        lambda x: F.struct(level(x).alias("level"), F.trim(F.regexp_replace(x, QUOTE, "")).alias("words")),
    )

    def joined(lines: Column) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size(lines) - 1),
            lambda i: (i == 0) | (F.get(lines, i)["level"] != F.coalesce(F.get(lines, i - 1)["level"], F.lit(-1))),
        )
        run = lambda starts: F.transform(
            starts,
            lambda s, j: F.struct(
                F.get(lines, s)["level"].alias("level"),
                F.array_join(
                    F.transform(
                        F.slice(lines, s + 1, F.coalesce(F.get(starts, j + 1), F.size(lines)) - s), lambda x: x["words"]
                    ),
                    "\n",
                ).alias("words"),
            ),
        )
        return let(starts, run)

    return let(lines, joined)


def normalised(words: Column) -> Column:
    """Lower-case letters and digits with single spaces, so that re-wrapped quotations still match."""
    return F.trim(F.regexp_replace(F.lower(words), r"[^\p{L}\p{N}]+", " "))


def sliced(parsed: DataFrame) -> DataFrame:
    """Add ``slice``, the number of the message's slice of time; messages without a time go."""
    bounds = parsed.agg(F.percentile_approx("sent_at", [i / SLICES for i in range(1, SLICES)], 10_000)).first()[0]
    over = F.filter(F.array(*[F.lit(b) for b in sorted(set(bounds or []))]), lambda b: b < F.col("sent_at"))
    return parsed.where("sent_at is not null").withColumn("slice", F.size(over) if bounds else F.lit(0))


def written_and_quoted(parsed: DataFrame) -> DataFrame:
    """Passages and their parts that messages wrote (level 0) or quoted from others (their outermost level), by hash.

    A passage or short part next to a quotation one level deeper is also
    listed ``within`` that: its hash then covers both.
    """
    said = F.transform(
        F.filter("passages", lambda p: p["words"].rlike(r"[\p{L}\p{N}]")),
        lambda p: F.struct(p["level"].alias("level"), p["words"].alias("words"), F.xxhash64(normalised(p["words"])).alias("hash")),
    )

    def around(said: Column) -> Column:
        deeper = lambda p, i: F.when(F.get(said, i)["level"] == p["level"] + 1, F.get(said, i)["hash"])
        outermost = F.array_min(F.filter(F.transform(said, lambda p: p["level"]), lambda level: level > 0))
        return F.transform(
            said,
            lambda p, i: F.struct(
                p["level"].alias("level"), p["words"].alias("words"), deeper(p, i - 1).alias("above"),
                deeper(p, i + 1).alias("below"), ((p["level"] == 0) | (p["level"] == outermost)).alias("counts"),
            ),
        )

    # Outer generators, because Spark computes the arrays of the others once more to filter out empty ones.
    runs = parsed.select("message_id", "sent_at", "slice", F.posexplode_outer(let(said, around)).alias("run", "p")).where("p.counts")
    place = ["message_id", "sent_at", "slice", "run"]
    split = runs.select(
        *place, (F.col("p.level") > 0).alias("quoted"), "p.above", "p.below",
        F.posexplode_outer(parts(F.btrim("p.words", F.lit(" \t\r\n")))).alias("part", "words"),
    )
    named = split.withColumn("words", normalised(F.col("words"))).withColumn("size", F.length("words"))
    return named.select(*place, "quoted", "size", F.inline_outer(keys())).where("passage is not null")


def parts(words: Column) -> Column:
    """The whole passage, then its paragraphs, lines and sentences."""
    cuts = [F.split(words, cut) for cut in (r"\n\s*\n", r"\n", SENTENCE_END)]
    return F.array_distinct(F.concat(F.array(words), *cuts))


def keys() -> Column:
    """Hashes of ``words``: by themselves if they tell enough, and within the quotations above and below."""
    key = lambda within, *parts: F.struct(F.lit(within).alias("within"), F.struct(F.xxhash64(*parts), F.hash(*parts)).alias("passage"))
    whole = F.col("part") == 0
    long = (F.col("size") >= MIN_LETTERS) | (F.size(F.split("words", " ")) >= MIN_WORDS)
    return F.array(
        F.when(whole | long, key(False, "words")),
        *[F.when((F.col("size") > 0) & F.col(c).isNotNull() & (whole | ~long), key(True, "words", c)) for c in ("above", "below")],
    )


def latest_authors(rows: DataFrame) -> DataFrame:
    """The quotations in ``rows`` with ``author``, the latest earlier message that wrote the passage."""
    writer = F.when(~F.col("quoted"), F.struct("sent_at", "message_id"))
    slices = rows.groupBy("passage", "slice").agg(F.max(writer).alias("last"))
    earlier = Window.partitionBy("passage").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("passage", "slice", F.max("last").over(earlier).alias("carried"))
    # Of messages sent at the same time, quotations come first: they don't answer each other.
    order = Window.partitionBy("passage", "slice").orderBy("sent_at", F.desc("quoted"), "message_id")
    inside = F.last(writer, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    met = rows.withColumn("inside", inside).where("quoted").join(carried, ["passage", "slice"])
    return met.withColumn("author", F.coalesce("inside", "carried")).where("author is not null")


def answers(parsed: DataFrame, stage: Stage) -> DataFrame:
    """The message that each reply answers: ``message_id`` and ``parent_id``.

    Of the authors that a reply's outermost quotations lead to, the latest counts.
    """
    met = latest_authors(stage.save(written_and_quoted(sliced(parsed)), "written_and_quoted"))
    best = met.groupBy("message_id", "run").agg(F.max(F.struct("size", "within", "author"))["author"].alias("author"))
    return best.groupBy("message_id").agg(F.max("author")["message_id"].alias("parent_id"))


def conversations(messages: DataFrame) -> DataFrame:
    """Messages in reply order: sort by ``conversation_id``, ``depth``, ``sent_at`` and ``message_id``.

    ``messages`` has ``message_id``, ``sent_at``, ``author`` and ``text``.
    Returns these with ``parent_id``, ``conversation_id`` (the id of the first
    message), ``depth`` (answers from there) and the text without quotations.
    """
    stage = Stage(messages.sparkSession, "quotations")
    single = messages.where("message_id is not null").groupBy("message_id").agg(
        F.min(F.struct("sent_at", "text", "author")).alias("m")
    )
    parsed = stage.save(
        single.select("message_id", "m.sent_at", "m.author", passages(F.col("m.text")).alias("passages")), "parsed"
    )
    parents = stage.save(answers(parsed, stage), "answers")
    place = stage.save(
        parsed.select("message_id").join(parents, "message_id", "left").select(
            "message_id", "parent_id",
            F.coalesce("parent_id", "message_id").alias("top"),
            F.col("parent_id").isNotNull().cast("long").alias("depth"),
        ),
        "place_0",
    )
    found, looking, turn = place.where("depth = 0"), place.where("depth > 0"), 0
    while not looking.isEmpty():  # every round doubles the distance that a message looks up
        turn += 1
        above = found.unionByName(looking).select(
            F.col("message_id").alias("top"), F.col("top").alias("__top"), F.col("depth").alias("__up")
        )
        moved = stage.save(
            looking.join(above, "top").select(
                "message_id", "parent_id", F.col("__top").alias("top"), (F.col("depth") + F.col("__up")).alias("depth"),
                (F.col("__up") > 0).alias("looking"),
            ),
            f"place_{turn}",
        )
        found = found.unionByName(moved.where(~F.col("looking")).drop("looking"))
        looking = moved.where("looking").drop("looking")
    place = found
    own = F.array_join(F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["words"]), "\n")
    return parsed.join(place, "message_id").select(
        F.col("top").alias("conversation_id"), "depth", "sent_at", "message_id", "parent_id", "author",
        F.trim(F.regexp_replace(own, r"\n{2,}", "\n")).alias("text"),
    )
