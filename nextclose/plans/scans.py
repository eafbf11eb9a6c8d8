"""Jobs that return the current snapshot of the stock, index and macro feeds."""

from nextclose.jobs import job
from nextclose.sources import tables

scan_bars = job(tables.scan_bars)
scan_index = job(tables.scan_index)
scan_macro = job(tables.scan_macro)
