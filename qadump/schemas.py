"""Declared schemas of the dump tables and the bundled lookup tables.

A dump release has eight content tables, each stored as one ``<Table>.xml`` file with one
``<row .../>`` element per line, plus three small lookup tables that label the numeric type
codes.  Every column is declared with a type (INTEGER, STRING, DATETIME or BOOLEAN) and a
mode (REQUIRED or NULLABLE).  These declarations drive parsing, validation, typed loads and
exports; nothing is ever inferred from the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INTEGER = "INTEGER"
STRING = "STRING"
DATETIME = "DATETIME"
BOOLEAN = "BOOLEAN"

SPARK_TYPES = {
    INTEGER: T.LongType(),
    STRING: T.StringType(),
    DATETIME: T.TimestampNTZType(),
    BOOLEAN: T.BooleanType(),
}


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    required: bool = False


@dataclass(frozen=True)
class TableSchema:
    """One declared table: its name, its columns in declared order, and its source names."""

    name: str
    columns: tuple[Column, ...]
    root: str

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name!r}")

    def struct_type(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, SPARK_TYPES[c.type], not c.required) for c in self.columns]
        )

    def ddl(self) -> str:
        spark_sql = {INTEGER: "BIGINT", STRING: "STRING", DATETIME: "TIMESTAMP_NTZ", BOOLEAN: "BOOLEAN"}
        return ", ".join(f"`{c.name}` {spark_sql[c.type]}" for c in self.columns)

    @property
    def line_table(self) -> str:
        """Name of the captured line table of this dump file, e.g. ``post_links_xml``."""
        snake = "".join("_" + ch.lower() if ch.isupper() else ch for ch in self.name).lstrip("_")
        return f"{snake}_xml"

    @property
    def xml_file(self) -> str:
        return f"{self.name}.xml"


def _table(name: str, root: str, *cols: tuple[str, str, bool]) -> TableSchema:
    return TableSchema(name, tuple(Column(n, t, r) for n, t, r in cols), root)


R, N = True, False

# The declared columns of the eight dump tables, in declared order: (name, type, required).
# They must equal the dump's published column layout, so they are written out as data.
BADGES = _table(
    "Badges", "badges",
    ("Id", INTEGER, R), ("UserId", INTEGER, R), ("Name", STRING, N), ("Date", DATETIME, N),
    ("Class", INTEGER, N), ("TagBased", BOOLEAN, N),
)
COMMENTS = _table(
    "Comments", "comments",
    ("Id", INTEGER, R), ("PostId", INTEGER, R), ("Score", INTEGER, R), ("Text", STRING, N),
    ("CreationDate", DATETIME, N), ("UserDisplayName", STRING, N), ("UserId", INTEGER, N),
    ("ContentLicense", STRING, N),
)
POST_HISTORY = _table(
    "PostHistory", "posthistory",
    ("Id", INTEGER, R), ("PostHistoryTypeId", INTEGER, R), ("PostId", INTEGER, R),
    ("RevisionGUID", STRING, N), ("CreationDate", DATETIME, N), ("UserId", INTEGER, N),
    ("UserDisplayName", STRING, N), ("Comment", STRING, N), ("Text", STRING, N),
    ("ContentLicense", STRING, N),
)
POST_LINKS = _table(
    "PostLinks", "postlinks",
    ("Id", INTEGER, R), ("CreationDate", DATETIME, N), ("PostId", INTEGER, R),
    ("RelatedPostId", INTEGER, R), ("LinkTypeId", INTEGER, N),
)
POSTS = _table(
    "Posts", "posts",
    ("Id", INTEGER, R), ("PostTypeId", INTEGER, N), ("AcceptedAnswerId", INTEGER, N),
    ("ParentId", INTEGER, N), ("CreationDate", DATETIME, N), ("DeletionDate", DATETIME, N),
    ("Score", INTEGER, N), ("ViewCount", INTEGER, N), ("Body", STRING, N),
    ("OwnerUserId", INTEGER, N), ("OwnerDisplayName", STRING, N), ("LastEditorUserId", INTEGER, N),
    ("LastEditorDisplayName", STRING, N), ("LastEditDate", DATETIME, N),
    ("LastActivityDate", DATETIME, N), ("Title", STRING, N), ("Tags", STRING, N),
    ("AnswerCount", INTEGER, N), ("CommentCount", INTEGER, N), ("FavoriteCount", INTEGER, N),
    ("ClosedDate", DATETIME, N), ("CommunityOwnedDate", DATETIME, N), ("ContentLicense", STRING, N),
)
TAGS = _table(
    "Tags", "tags",
    ("Id", INTEGER, R), ("TagName", STRING, N), ("Count", INTEGER, N),
    ("ExcerptPostId", INTEGER, N), ("WikiPostId", INTEGER, N),
)
USERS = _table(
    "Users", "users",
    ("Id", INTEGER, R), ("Reputation", INTEGER, R), ("CreationDate", DATETIME, N),
    ("DisplayName", STRING, N), ("LastAccessDate", DATETIME, N), ("WebsiteUrl", STRING, N),
    ("Location", STRING, N), ("ProfileImageUrl", STRING, N), ("AboutMe", STRING, N),
    ("Views", INTEGER, N), ("UpVotes", INTEGER, N), ("DownVotes", INTEGER, N), ("Age", INTEGER, N),
    ("AccountId", INTEGER, N), ("EmailHash", STRING, N),
)
VOTES = _table(
    "Votes", "votes",
    ("Id", INTEGER, R), ("PostId", INTEGER, R), ("VoteTypeId", INTEGER, N), ("UserId", INTEGER, N),
    ("CreationDate", DATETIME, N), ("BountyAmount", INTEGER, N),
)

# Load order of a whole-dump ingest.
DUMP_TABLES: tuple[TableSchema, ...] = (
    BADGES, COMMENTS, POST_HISTORY, POST_LINKS, POSTS, TAGS, USERS, VOTES,
)
BY_NAME = {t.name: t for t in DUMP_TABLES}

# Lookup tables share one schema: both columns required.
LOOKUP_COLUMNS = (Column("Id", INTEGER, True), Column("Type", STRING, True))

# The bundled lookup rows (Id, Type).  Ids have gaps; they are never numbered by position.
POST_TYPES = (
    (1, "Question"), (2, "Answer"), (3, "Wiki"), (4, "TagWikiExcerpt"), (5, "TagWiki"),
    (6, "ModeratorNomination"), (7, "WikiPlaceholder"), (8, "PrivilegeWiki"),
)
POST_HISTORY_TYPES = (
    (1, "Initial Title"), (2, "Initial Body"), (3, "Initial Tags"), (4, "Edit Title"),
    (5, "Edit Body"), (6, "Edit Tags"), (7, "Rollback Title"), (8, "Rollback Body"),
    (9, "Rollback Tags"), (10, "Post Closed"), (11, "Post Reopened"), (12, "Post Deleted"),
    (13, "Post Undeleted"), (14, "Post Locked"), (15, "Post Unlocked"), (16, "Community Owned"),
    (17, "Post Migrated"), (18, "Question Merged"), (19, "Question Protected"),
    (20, "Question Unprotected"), (22, "Question Unmerged"), (24, "Suggested Edit Applied"),
    (25, "Post Tweeted"), (31, "Discussion moved to chat"), (33, "Post Notice Added"),
    (34, "Post Notice Removed"), (35, "Post Migrated Away"), (36, "Post Migrated Here"),
    (37, "Post Merge Source"), (38, "Post Merge Destination"), (50, "CommunityBump"),
)
VOTE_TYPES = (
    (1, "AcceptedByOriginator"), (2, "UpMod"), (3, "DownMod"), (4, "Offensive"), (5, "Favorite"),
    (6, "Close"), (7, "Reopen"), (8, "BountyStart"), (9, "BountyClose"), (10, "Deletion"),
    (11, "Undeletion"), (12, "Spam"), (15, "ModeratorReview"), (16, "ApproveEditSuggestion"),
)

# Publication order of the lookups after the dump tables.
LOOKUPS = {"PostType": POST_TYPES, "PostHistoryType": POST_HISTORY_TYPES, "VoteType": VOTE_TYPES}
LOOKUP_SCHEMA = TableSchema("Lookup", LOOKUP_COLUMNS, "")


def schema_from_descriptor(name: str, descriptor: list[dict]) -> TableSchema:
    """The schema of table ``name`` from a list of ``{"name", "type", "mode"}``, in order of the columns.

    ``type`` is INTEGER, STRING, DATETIME or BOOLEAN; ``mode`` is REQUIRED or NULLABLE, and
    NULLABLE if it is left out.
    """
    columns = []
    for entry in descriptor:
        mode = entry.get("mode", "NULLABLE")
        if entry["type"] not in SPARK_TYPES or mode not in ("REQUIRED", "NULLABLE"):
            raise ValueError(f"{name}.{entry['name']}: unknown type {entry['type']!r} or mode {mode!r}")
        columns.append(Column(entry["name"], entry["type"], mode == "REQUIRED"))
    if len({c.name for c in columns}) < len(columns) or not columns:
        raise ValueError(f"{name}: a descriptor needs columns, each with its own name")
    return TableSchema(name, tuple(columns), name.lower())


def table_schema(name: str) -> TableSchema:
    """Schema of a dump table by its name (``Badges`` ... ``Votes``)."""
    try:
        return BY_NAME[name]
    except KeyError:
        raise KeyError(f"unknown dump table {name!r}; expected one of {sorted(BY_NAME)}") from None


def lookup_table(spark: SparkSession, name: str) -> DataFrame:
    """One bundled lookup table as a typed ``(Id BIGINT, Type STRING)`` DataFrame.

    Lookups hold a few dozen fixed rows, so they are always safe to broadcast.
    """
    rows = LOOKUPS[name]
    return spark.createDataFrame(list(rows), T.StructType([
        T.StructField("Id", T.LongType(), False), T.StructField("Type", T.StringType(), False),
    ]))


def lookup_tables(spark: SparkSession) -> DataFrame:
    """All three lookups as ``(table, Id, Type)``."""
    rows = [(t, i, label) for t, items in LOOKUPS.items() for i, label in items]
    return spark.createDataFrame(rows, "table string, Id bigint, Type string")
