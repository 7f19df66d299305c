"""Custom properties of events and visitors: typed filters, catalogs, values, series and pivots."""
