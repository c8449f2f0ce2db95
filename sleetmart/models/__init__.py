"""Models trained on earlier years and evaluated on the latest year."""
