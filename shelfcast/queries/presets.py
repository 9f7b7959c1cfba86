"""Settings presets for the built-in queries: the defaults and three variants."""

from shelfcast.settings import Settings

STANDARD = Settings()
WITH_INVENTORY = Settings(
    measures=("sellin", "sellout", "onhand_inventory", "leftover_inventory")
)
QUARTER_LOOKBACK = Settings(lookback=3)
# The boosting round limits are high enough that only early stopping ends training.
UNTIL_EARLY_STOP = Settings.from_dict(
    {"round_cap": 10_000, "trees": {"deep": {"round_cap": 100_000}}}
)
