"""Jobs that apply individual catalogue rules to each card."""
