"""Inputs and outputs: the flow's tables, landed lines, CSV files, exports and generated data."""
