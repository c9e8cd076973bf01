"""Models trained on past uploads and clerical review decisions."""
