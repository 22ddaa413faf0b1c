"""Operations on document corpora: deduplication, filtering, tokenising, sharding.

Each module holds one operator with a general interface and one query
function of (spark, folder of tables) that applies it to the whole table.
"""
