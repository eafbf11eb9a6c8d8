"""Next-session forecasting of indexes and stocks from prices and macro series, on Apache Spark."""

from nextclose.functions.series import Series
from nextclose.settings import Boosting, Study

__all__ = ["Boosting", "Series", "Study"]
