"""SQL building blocks for stating some query results directly over the captured line tables.

The statements in the report modules use these fragments.  They are written for DuckDB
(RE2 regular expressions) and read the line tables under their own names (``votes_xml``,
``post_links_xml``, ...).  They hold for files without faults or encoded characters, such as
the Votes and PostLinks files, where every row line is a typed row.
"""

# Leading white space as a string strip removes it, then "<row".
ROW_LINE = (
    r"^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}"
    r"\x{205f}\x{3000}]*<row"
)


def attribute(name: str) -> str:
    """SQL for the raw text of attribute ``name`` of ``line`` in either quote style, else NULL."""
    dq = rf"""\s{name}\s*=\s*"([^"]*)\""""
    sq = rf"""\s{name}\s*=\s*'([^']*)'"""
    sq_sql = sq.replace("'", "''")
    return (f"CASE WHEN regexp_matches(line, '{dq}') THEN regexp_extract(line, '{dq}', 1) "
            f"WHEN regexp_matches(line, '{sq_sql}') THEN regexp_extract(line, '{sq_sql}', 1) END")


def typed_view(table: str, columns: list[tuple[str, str]]) -> str:
    """``SELECT line_no, <typed columns> FROM <table>`` over its row lines."""
    cols = ",\n    ".join(f"TRY_CAST({attribute(c)} AS {t}) AS {c}" for c, t in columns)
    return f"SELECT line_no,\n    {cols}\n  FROM {table} WHERE regexp_matches(line, '{ROW_LINE}')"


VOTES_COLUMNS = [("Id", "BIGINT"), ("PostId", "BIGINT"), ("VoteTypeId", "BIGINT"),
                 ("UserId", "BIGINT"), ("CreationDate", "TIMESTAMP"), ("BountyAmount", "BIGINT")]
POST_LINKS_COLUMNS = [("Id", "BIGINT"), ("CreationDate", "TIMESTAMP"), ("PostId", "BIGINT"),
                      ("RelatedPostId", "BIGINT"), ("LinkTypeId", "BIGINT")]

TYPED_VOTES = typed_view("votes_xml", VOTES_COLUMNS)
TYPED_POST_LINKS = typed_view("post_links_xml", POST_LINKS_COLUMNS)

# The VoteType lookup as SQL rows.
VOTE_TYPE_VALUES = (
    "(1, 'AcceptedByOriginator'), (2, 'UpMod'), (3, 'DownMod'), (4, 'Offensive'), (5, 'Favorite'), "
    "(6, 'Close'), (7, 'Reopen'), (8, 'BountyStart'), (9, 'BountyClose'), (10, 'Deletion'), "
    "(11, 'Undeletion'), (12, 'Spam'), (15, 'ModeratorReview'), (16, 'ApproveEditSuggestion')"
)
