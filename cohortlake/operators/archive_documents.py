"""Raw monthly archives: the source's JSON text to processed game rows.

Bodies arrive as the source sent them, so some are cut off, are error pages or
hold an error object.  Parsing is done once per body, in the JVM, and what it
gives is written flat; the processed games and the list of unreadable
documents are both read from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions import epoch_to_utc
from cohortlake.operators.dedup import latest_per_key
from cohortlake.schemas import PROCESSED_GAMES, conform


# JSON as the standard has it, without Spark's additions.
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _listed_games(body: Column) -> Column:
    """The elements of ``games``, or null when the body is not one valid JSON
    object with such an array.

    The JSON parser stops at the end of the first value.  The body is therefore
    read once as a member of an object and once as an element of an array, each
    with a mark behind it: text after the body's end hides one of the marks.
    Only the games become variants, so a document may be of any length.
    """
    inside = F.from_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":0}')), "body struct<games array<variant>>, end int", _STRICT)
    among = F.from_json(F.concat(F.lit("["), body, F.lit(',{"end":0}]')), "array<struct<end int>>", _STRICT)
    alone = (inside["end"] == 0) & (F.size(among) == 2) & (F.get(among, F.lit(1))["end"] == 0)
    return F.when(alone, inside["body"]["games"])


def parse_archive_documents(documents: DataFrame) -> DataFrame:
    """One row per listed game, and one without a game for a document that has none.

    ``readable`` is false for documents whose body gives no games array.
    ``position`` is the game's place in the array.
    """
    listed = documents.select("player_key", "archive_month", "fetched_at", _listed_games(F.col("body")).alias("games"))
    rows = listed.select(
        "player_key",
        "archive_month",
        "fetched_at",
        F.col("games").isNotNull().alias("readable"),
        F.posexplode_outer("games").alias("position", "game"),
    )

    def member(path: str, kind: str = "string") -> Column:
        return F.try_variant_get("game", f"$.{path}", kind)

    return rows.select(
        "player_key",
        "archive_month",
        "fetched_at",
        "readable",
        "position",
        F.regexp_extract(member("url"), "/([0-9]+)[^/]*$", 1).try_cast("long").alias("game_id"),
        member("url").alias("url"),
        epoch_to_utc(member("end_time", "long")).alias("end_time"),
        member("time_control").alias("time_control"),
        member("time_class").alias("time_class"),
        member("rules").alias("rules"),
        member("rated", "boolean").alias("rated"),
        *[
            member(f"{side}.{name}", kind).alias(f"{side}_{name}")
            for side in ("white", "black")
            for name, kind in (("username", "string"), ("rating", "int"), ("result", "string"))
        ],
    )


def document_games(parsed: DataFrame) -> DataFrame:
    """Processed games of parsed documents: one row per (game_id, player_key),
    from its latest fetch, then the later month, then the later place in the array."""
    games = parsed.filter(F.col("game_id").isNotNull())
    latest = latest_per_key(games, ["game_id", "player_key"], "fetched_at", "archive_month", "position")
    return conform(latest, PROCESSED_GAMES)


def unreadable_documents(parsed: DataFrame) -> DataFrame:
    """Player, month and fetch time of documents to fetch again."""
    return parsed.filter(~F.col("readable")).select("player_key", "archive_month", "fetched_at")


# Reference SQL (DuckDB) over archive_documents, used by the tests.
DOCUMENT_GAMES_SQL = r"""
with bodies as (
    select player_key, archive_month, fetched_at, body::json as body
    from archive_documents where json_valid(body)
),
listed as (
    select player_key, archive_month, fetched_at,
           unnest(json_extract(body, '$.games[*]')) as game,
           generate_subscripts(json_extract(body, '$.games[*]'), 1) as position
    from bodies where json_type(body, '$.games') = 'ARRAY'
),
games as (
    select *, try_cast(regexp_extract(game ->> '$.url', '/([0-9]+)[^/]*$', 1) as bigint) as game_id from listed
)
select game_id, player_key, archive_month, game ->> '$.url' as url,
       make_timestamp((game ->> '$.end_time')::bigint * 1000000) as end_time,
       game ->> '$.time_control' as time_control, game ->> '$.time_class' as time_class,
       game ->> '$.rules' as rules, (game ->> '$.rated')::boolean as rated,
       game ->> '$.white.username' as white_username, (game ->> '$.white.rating')::int as white_rating,
       game ->> '$.white.result' as white_result,
       game ->> '$.black.username' as black_username, (game ->> '$.black.rating')::int as black_rating,
       game ->> '$.black.result' as black_result, fetched_at
from games where game_id is not null
qualify row_number() over (partition by game_id, player_key
                           order by fetched_at desc, archive_month desc, position desc) = 1
"""
