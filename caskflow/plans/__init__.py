"""Named reports, marts, checks and jobs built from the operators."""
