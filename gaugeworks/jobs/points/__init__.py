"""Jobs on the labelled points table, which holds numeric features with a label, a category and a target."""
