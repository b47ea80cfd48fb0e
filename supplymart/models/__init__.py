"""Risk scorecards and the demand forecast. Each is fitted on historical data and applied to unseen rows."""
