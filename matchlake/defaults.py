"""Default parameters of the forecasting study.

The league under study, the period used to pick odds sources, the held-out test
period and the feature thresholds. Every operator takes these as arguments; the
values here are what the plans use when none are given.
"""

LEAGUE_ID = 148
SELECTION_START = "2018-01-01"
SELECTION_END = "2019-12-01"
SOURCE_RATIO = 0.975
NA_RATIO = 0.15
TEST_START = "2019-12-20"
TEST_END = "2019-12-24"
N_FOLDS = 8
FOLD_SEED = 7
TEST_SHARE = 0.2
