"""Price indices, valuations and forecasts fitted to the stored listings."""
