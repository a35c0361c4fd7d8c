"""The review comment of a change set: what its changed models affect, as Markdown in parts of bounded size.

A comment is a head with the totals and a foldable block for each changed model file.  Blocks go
whole into one part where they fit.  A larger one is cut between lines, and each piece is folded on its own,
so every part can be read by itself.  No change set's text is put together before it is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COMMENT_MARKER = "<!-- model-change-impact-report -->"
COMMENT_LIMIT = 60_000
FILE_TABLE = "| File | Models impacted | Projects impacted | Columns impacted |\n| :- | -: | -: | -: |"
# A table inside a list needs an empty line before it.
MODEL_TABLE = "\n  | Project | Model | Columns | Depth |\n  | :- | :- | :- | -: |"
# Characters kept free in each part for its marks.
MARK_ROOM = 80
LINE = ["change_id", "file_path", "section", "request", "line"]


def _safe(text: Column) -> Column:
    """Text that can neither open nor close a fold."""
    return F.replace(text, F.lit("<"), F.lit("&lt;"))


def _cell(text: Column) -> Column:
    return F.replace(_safe(text), F.lit("|"), F.lit("\\|"))


def _lines(rows: DataFrame, section: int, *texts: Column | str, file="", request="", line=0, lead=None) -> DataFrame:
    """One line for each text of each row; null texts give none.

    ``lead`` is what stands above the first of several such lines, again wherever a piece begins with one.
    """
    numbered = F.posexplode(F.array(*(F.lit(t) for t in texts))).alias("at", "text")
    made = rows.select(
        "change_id", F.lit(file).alias("file_path"), F.lit(section).alias("section"), F.lit(request).alias("request"),
        F.lit(line).alias("first"), F.lit(lead).cast("string").alias("lead"), numbered,
    )
    return made.where("text is not null").select(*LINE[:-1], (F.col("first") + F.col("at")).alias("line"), "lead", "text")


def comment_lines(outputs: dict[str, DataFrame]) -> DataFrame:
    """(change_id, file_path, section, request, line, lead, text): every line, those of the head without a file.

    ``outputs`` are the stored outputs of the change report (``run_change_outputs``).
    """
    stats, report, details = outputs["stats"], outputs["report"], outputs["details"]
    counts = ("impacted_models", "impacted_projects", "impacted_columns")
    head = _lines(
        stats, 0, "## Model change impact", "",
        F.format_string("Changed files: %d", "changed_files"), F.format_string("Changed model files: %d", "changed_model_files"),
        F.format_string("Impact requests: %d", "requests"), "",
        F.when(F.col("changed_model_files") == 0, "No model SQL files changed."),
    )
    files = _lines(
        report.withColumn("path", _cell(F.col("file_path"))), 1, F.format_string("| %s | **%d** | **%d** | **%d** |", "path", *counts),
        request=F.col("file_path"), lead=FILE_TABLE,
    )

    def changed(label: str, name: str) -> Column:
        return F.when(F.size(name) > 0, F.concat(F.lit(f"  - {label}: "), _safe(F.array_join(name, ", "))))

    no_changes = F.size(F.concat("added_columns", "removed_columns", "modified_columns")) == 0
    file = F.col("file_path")
    about = _lines(
        report, 2, F.concat(F.lit("### "), _safe(file)), F.format_string("- Model: `%s`", "model_name"),
        F.format_string("- Model id: `%s`", "unique_id"), F.format_string("- Type of change: **%s**", "change_type"),
        F.when(no_changes, "- Column changes: none").otherwise("- Column changes:"),
        changed("Added", "added_columns"), changed("Removed", "removed_columns"), changed("Modified", "modified_columns"), file=file,
    )
    answers = outputs["requests"].select("change_id", "request_key", "unique_id").join(
        outputs["parsed"].select("change_id", "request_key", "status", "error_text"), ["change_id", "request_key"], "left"
    )
    asked = report.select("change_id", "file_path", "unique_id").join(answers, ["change_id", "unique_id"])
    request = F.col("request_key")
    results = _lines(
        asked, 3, F.concat(F.lit("- Impact of `"), request, F.lit("`: "), F.coalesce("status", F.lit("not reported"))),
        F.concat(F.lit("  - Error: "), F.replace(_safe(F.col("error_text")), F.lit("\n"), F.lit("\n    "))), file=file, request=request, line=-2,
    )
    found = asked.join(details, ["change_id", "request_key"])
    models = _lines(
        found.where("kind = 'item'"), 3, F.concat(F.lit("  | "), F.concat_ws(
            " | ", *(_cell(F.col(name)) for name in ("project", "model_name", "columns")), F.coalesce(F.col("depth").cast("string"), F.lit("unknown"))
        ), F.lit(" |")), file=file, request=request, line=F.col("line_no"), lead=MODEL_TABLE,
    )
    names = _lines(
        found.where("kind != 'item'"), 3, F.when(F.col("kind") == "model", F.concat(F.lit("  - "), _safe(F.col("model_name"))))
        .when(F.col("kind") == "more", F.format_string("  - (+%d more)", "remaining"))
        .otherwise(F.concat(F.lit("  - Columns reported: "), _safe(F.col("columns")))), file=file, request=request, line=F.col("line_no"),
    )
    return head.union(files).union(about).union(results).union(models).union(names)


def comment_pieces(lines: DataFrame, folds: DataFrame, room: int) -> DataFrame:
    """(change_id, file_path, piece, text): each file's lines in pieces of at most ``room`` characters.

    ``folds`` has the summary line of each file.  A piece takes the lines that begin within half of the
    room, and longer lines than an eighth of it are cut.  What is left holds the fold and a repeated lead.
    """
    longest = room // 8
    starts = F.sequence(F.lit(1), F.greatest(F.char_length("text"), F.lit(1)), F.lit(longest))
    short = lines.select("*", F.posexplode(starts).alias("cut", "start")).withColumn("text", F.substring("text", F.col("start"), F.lit(longest)))
    order = Window.partitionBy("change_id", "file_path").orderBy("section", "request", "line", "cut")
    goes_on = short.withColumn("goes_on", F.lag("lead").over(order).eqNullSafe(F.col("lead")))
    led = F.concat_ws("\n", "lead", "text")
    opened = goes_on.withColumn("text", F.when(F.col("goes_on"), F.col("text")).otherwise(led))
    before = F.sum(F.char_length("text") + 1).over(order) - F.char_length("text") - 1
    placed = opened.withColumn("piece", F.floor(before / (room // 2)).cast("int"))
    begins = F.col("goes_on") & (F.lag("piece").over(order) != F.col("piece"))
    placed = placed.withColumn("text", F.when(begins, led).otherwise(F.col("text")))
    ordered = F.array_sort(F.collect_list(F.struct("section", "request", "line", "cut", "text")))
    pieces = placed.groupBy("change_id", "file_path", "piece").agg(F.array_join(F.transform(ordered, lambda x: x["text"]), "\n").alias("text"))
    more = F.when(F.col("piece") > 0, " (continued)").otherwise("")
    fold = F.concat(F.lit("\n<details>\n<summary>"), F.col("summary"), more, F.lit("</summary>\n\n"), F.col("text"), F.lit("\n\n</details>"))
    return pieces.join(folds, ["change_id", "file_path"], "left").select(
        "change_id", "file_path", "piece", F.coalesce(fold, F.col("text")).alias("text")
    )


def packed_parts(pieces: DataFrame, room: int) -> DataFrame:
    """``pieces`` with the ``part`` that each goes into: the next one when the current one is full.

    Only the sizes of a change set's pieces come together.
    """
    sizes = F.array_sort(F.collect_list(F.struct("file_path", "piece", (F.char_length("text") + 1).alias("size"))))

    def put(state: Column, piece: Column) -> Column:
        fits = state["used"] + piece["size"] <= room
        part = F.when(fits, state["part"]).otherwise(state["part"] + 1)
        return F.struct(
            part.alias("part"), F.when(fits, state["used"] + piece["size"]).otherwise(piece["size"]).alias("used"),
            F.concat(state["parts"], F.array(part)).alias("parts"),
        )

    start = F.struct(F.lit(1).alias("part"), F.lit(0).alias("used"), F.array().cast("array<int>").alias("parts"))
    by_set = pieces.groupBy("change_id").agg(sizes.alias("pieces"))
    chosen = by_set.select("change_id", "pieces", F.aggregate("pieces", start, put, lambda state: state["parts"]).alias("part"))
    placed = chosen.select("change_id", F.explode(F.arrays_zip("pieces", "part")).alias("x"))
    return pieces.join(placed.select("change_id", "x.pieces.file_path", "x.pieces.piece", "x.part"), ["change_id", "file_path", "piece"])


def comment_markdown(outputs: dict[str, DataFrame], limit: int = COMMENT_LIMIT) -> DataFrame:
    """(change_id, part, parts, body): each change set's comment in parts of at most ``limit`` characters."""
    room = limit - MARK_ROOM
    folds = outputs["report"].select("change_id", "file_path", F.format_string(
        "%s | %d models | %d projects | %d columns", _safe(F.col("file_path")), "impacted_models", "impacted_projects", "impacted_columns"
    ).alias("summary"))
    parted = packed_parts(comment_pieces(comment_lines(outputs), folds, room), room)
    ordered = F.array_sort(F.collect_list(F.struct("file_path", "piece", "text")))
    bodies = parted.groupBy("change_id", "part").agg(F.array_join(F.transform(ordered, lambda x: x["text"]), "\n").alias("text"))
    counted = bodies.withColumn("parts", F.max("part").over(Window.partitionBy("change_id")))
    mark = F.when(F.col("parts") > 1, F.format_string("\n<!-- part %d/%d -->\n", "part", "parts")).otherwise("")
    return counted.select("change_id", "part", "parts", F.concat(F.lit(COMMENT_MARKER), mark, F.lit("\n"), F.col("text")).alias("body"))
