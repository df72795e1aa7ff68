"""Ratings of opponents from the margins of their games."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def margin_ratings(sides: DataFrame, group: str, team: str, opponent: str, margin: str) -> DataFrame:
    """(``group``, ``team``, ``games``, ``mean_margin``, ``schedule``, ``rating``) for each team of a group.

    ``sides`` has a row for each team in a game, so two a game. A rating is the team's mean margin
    plus the mean rating of its opponents, for all teams at once; teams linked by games average 0.
    Games are summed for each pair of teams first, so a task gets a group's pairs and not its games."""
    pairs = sides.groupBy(group, team, opponent).agg(F.count(F.lit(1)).alias("n"), F.sum(margin).cast("double").alias("total"))

    def solved(met: pd.DataFrame) -> pd.DataFrame:
        teams, own = np.unique(met[team], return_inverse=True)
        n = np.zeros((len(teams), len(teams)))
        n[own, np.searchsorted(teams, met[opponent])] = met["n"]
        games, total = n.sum(axis=1), np.bincount(own, met["total"])
        # Of all solutions, the shortest is the one that averages 0 among linked teams.
        rating = np.linalg.lstsq(np.diag(games) - n, total, rcond=1e-12)[0]
        return pd.DataFrame({group: met[group].iloc[0], team: teams, "games": games.astype(np.int64), "mean_margin": total / games,
                             "schedule": n @ rating / games, "rating": rating})

    types = {f.name: f.dataType.simpleString() for f in pairs.schema.fields}
    return pairs.groupBy(group).applyInPandas(
        solved, f"{group} {types[group]}, {team} {types[team]}, games long, mean_margin double, schedule double, rating double")
