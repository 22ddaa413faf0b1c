"""Results by opening, read from the move text of the landed game records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions import rounded_ratio
from cohortlake.operators.dedup import latest_per_key
from cohortlake.operators.star import STAR_SQL

# Words of the move text that state the game's result.
RESULT_WORDS = ("1-0", "0-1", "1/2-1/2", "*")


def opening_moves(pgn: Column, plies: int = 4) -> Column:
    """The first ``plies`` moves of a game record joined by spaces, or null when
    it has fewer.  Header lines, comments in braces, move numbers (also when
    joined to a move) and the result are not moves."""
    moves = F.regexp_replace(pgn, r"(^|\n)\[[^\n]*", " ")
    moves = F.regexp_replace(moves, r"\{[^}]*\}", " ")
    moves = F.regexp_replace(moves, r"(^|\s)[0-9]+\.+", " ")
    words = F.filter(F.split(moves, r"\s+"), lambda word: (word != "") & ~word.isin(*RESULT_WORDS))
    first = F.slice(words, 1, plies)
    return F.when(F.size(first) == plies, F.array_join(first, " "))


def opening_performance(fact: DataFrame, landed_games: DataFrame, plies: int = 4) -> DataFrame:
    """Games and win rate per rule set, opening and colour played.

    Each row of the games fact takes the record of its latest fetch; games
    without a record or with fewer moves are left out.  The moves are cut out
    during the scan, so the long record never crosses a shuffle, and both sides
    of the join are spread by game and player, which no single player can skew.
    A null result counts as a game but not in the win rate.
    """
    records = landed_games.select(
        "game_id", "player_key", "fetched_at", "rules", opening_moves(F.col("pgn"), plies).alias("opening")
    )
    latest = latest_per_key(records, ["game_id", "player_key"], "fetched_at").filter(F.col("opening").isNotNull())
    games = fact.select(
        F.shiftright("game_key", 1).alias("game_id"), "player_key", "player_color", "result_bucket"
    )
    counts = (
        games.join(latest, ["game_id", "player_key"])
        .groupBy("rules", "opening", "player_color")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if(F.col("result_bucket") == "win").alias("wins"),
            F.count("result_bucket").alias("results"),
        )
    )
    return counts.select(
        "rules", "opening", "player_color", "games", rounded_ratio(F.col("wins"), F.col("results")).alias("win_rate")
    )


# Reference SQL (DuckDB) over the landed tables, used by the tests.
OPENING_PERFORMANCE_SQL = STAR_SQL + r"""
, records as (
    select game_id, player_key, rules,
           list_filter(
               string_split_regex(
                   regexp_replace(
                       regexp_replace(
                           array_to_string(list_filter(string_split(pgn, chr(10)), lambda line: line not like '[%'), chr(10)),
                           '\{[^}]*\}', ' ', 'g'),
                       '(^|\s)[0-9]+\.+', ' ', 'g'),
                   '\s+'),
               lambda word: word not in ('', '1-0', '0-1', '1/2-1/2', '*')) as moves
    from archive_games
    qualify row_number() over (partition by game_id, player_key order by fetched_at desc) = 1
)
select r.rules, array_to_string(r.moves[1:4], ' ') as opening, f.player_color, count(*) as games,
       floor((2000 * count(*) filter (f.result_bucket = 'win') + count(f.result_bucket))
             / nullif(2 * count(f.result_bucket), 0)) / 1000 as win_rate
from fact_games f
join records r on r.game_id = f.game_key // 2 and r.player_key = f.player_key
where len(r.moves) >= 4
group by all
"""
