"""Column groups used by the standard exploratory tables."""

NUMERIC_COLUMNS = ("amt", "zip", "city_pop", "lat", "long", "merch_lat", "merch_long")
CATEGORY_COLUMNS = ("category", "gender", "job", "city", "state")
TEXT_COLUMNS = ("trans_date_trans_time", *CATEGORY_COLUMNS, "dob")

# Features whose distributions are compared between classes.
CLASS_COMPARISON_FEATURES = ("amt", "distance_km", "idade")

# Long-tailed features whose distribution shape is only visible after outlier removal.
LONG_TAILED_FEATURES = ("amt", "city_pop", "distance_km")
