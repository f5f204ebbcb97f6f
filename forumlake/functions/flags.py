"""Row-level flags and cleanups of the silver layer.

All comparisons are exact and case-sensitive unless stated, and keep SQL's
three-valued logic: an unknown input gives an unknown flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELETED_AUTHOR = "[deleted]"
REMOVED_BODY = "[removed]"
AUTO_MODERATOR = "AutoModerator"
MOD_TEAM_SUFFIX = "-modteam"
# Share of title words found in the URL at or above which a link post counts as spam.
SPAM_THRESHOLD = 60.0


def deleted_author(author: Column, fullname: Column) -> Column:
    """The account was deleted: the name reads '[deleted]' and no fullname is left."""
    return (author == F.lit(DELETED_AUTHOR)) & fullname.isNull()


def removed_body(body: Column) -> Column:
    """The text was removed; a '[deleted]' body is not a removal."""
    return body == F.lit(REMOVED_BODY)


def title_url_overlap(title: Column, url: Column) -> Column:
    """Percent of the title's space-separated pieces that occur in the URL.

    Both sides are lower-cased.  The title is split at every single space and
    empty pieces are kept (an empty piece occurs in any URL); repeated pieces
    count each time.  A null title gives null, a null URL 0.
    """
    pieces = F.split(F.lower(title), " ", -1)
    lowered_url = F.lower(url)
    found = F.size(F.filter(pieces, lambda piece: F.coalesce(lowered_url.contains(piece), F.lit(False))))
    return F.when(title.isNull(), F.lit(None).cast("double")).otherwise(
        (found * F.lit(100.0)) / F.size(pieces)
    )


def is_self_domain(domain: Column, subreddit: Column) -> Column:
    return domain == F.concat(F.lit("self."), subreddit)


def link_spam(overlap: Column, domain: Column, subreddit: Column, threshold: float = SPAM_THRESHOLD) -> Column:
    """A link post whose title mostly repeats its URL; self posts are never spam."""
    return (overlap >= F.lit(threshold)) & ~is_self_domain(domain, subreddit)


def strip_parent_prefix(parent_id: Column) -> Column:
    """Remove one leading 't1_' or 't3_' (so 't1_t3_a' becomes 't3_a')."""
    return F.regexp_replace(parent_id, r"^t[13]_", "")


def strip_link_prefix(link_id: Column) -> Column:
    """Remove a leading 't3_'."""
    return F.regexp_replace(link_id, r"^t3_", "")


def by_mod_team(author: Column) -> Column:
    """Written by a subreddit's moderator-team account ('<name>-ModTeam', any case)."""
    return F.lower(author).endswith(MOD_TEAM_SUFFIX)


def by_auto_moderator(author: Column) -> Column:
    return author == F.lit(AUTO_MODERATOR)


def post_text(title: Column, body: Column) -> Column:
    """Title and body joined by one space, nulls skipped."""
    return F.concat_ws(" ", title, body)
