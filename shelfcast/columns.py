"""Column names shared by all tables.

An *item* is a product, a *period* is a calendar month, and an *origin* is the period a forecast
is made from. *Step* ``h`` forecasts ``h + 1`` periods ahead of the origin.
"""

ITEM_COL = "sku_name"
YEAR_COL = "year"
MONTH_COL = "month"
ITEM_CODE_COL = "sku_coded"
FOLD_COL = "fold"
TIME_STEP_COL = "time_step"
LOOKBACK_INDEX_COL = "lookback_ix"
FAMILY_COL = "family"
MEASURE_COL = "measure"
LABEL_COL = "label"
PREDICTIONS_COL = "preds"
FORECAST_ID_COL = "Item_ID"
FORECAST_COL = "Target"

PERIOD_COLS = [YEAR_COL, MONTH_COL]
KEY_COLS = [ITEM_COL, YEAR_COL, MONTH_COL]
FAMILY_PAIR_COLS = ["base_family", "meta_family"]


def relative_col_name(measure: str) -> str:
    """Return the column name for the measure divided by its period median."""
    return f"rel_{measure}"


def label(measure: str, step: int) -> str:
    """Return the column name for the measure's actual value at a forecast step."""
    return f"{measure}_target_{step}"


def prediction_col_name(measure: str, step: int) -> str:
    """Return the column name for the measure's predicted value at a forecast step."""
    return f"{measure}_preds_{step}"


def rolling(measure: str, window: int) -> str:
    """Return the column name for the measure's rolling median over ``window`` periods."""
    return f"{measure}_{window}month_MM"
