"""fewlabel: active learning for crop classification on Spark.

The package cleans labelled satellite feature tables, cuts reproducible
experiment splits per domain (a US state), scores unlabelled rows by model
uncertainty, matches uncertain rows to their nearest labelled neighbours in
the same or other domains, and grows a training set while refitting random
forests and recording learning curves against a random baseline.

Every operator is a function from DataFrames to DataFrames; nothing pulls a
table through the driver except small, explicitly bounded results (chosen
ids, class lists, pivot vectors, fitted models).
"""

from fewlabel.schema import FEATURE_COLUMNS, WANTED_CROPS

__all__ = ["FEATURE_COLUMNS", "WANTED_CROPS"]
