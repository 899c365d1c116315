"""paddock: a Spark-native warehouse for motor-racing results.

The library loads typed tables, merges an outside historical feed into a
local warehouse by natural key, assigns and translates surrogate keys,
evolves schemas, checks integrity rules, finds and fuses duplicate
records, and builds star-join and season reports.  Every job is a
DataFrame plan: Catalyst and adaptive execution choose the physical
strategy.
"""

__version__ = "0.1.0"
