"""tipoff: Spark jobs for logs of head-to-head contests.

Cleans and deduplicates team-game logs, derives each side's pre-game form,
opponent strength and rest from earlier games only, pairs the sides into one
row per game, and trains and checks a home-win model with Spark ML.
"""

__version__ = "0.1.0"
