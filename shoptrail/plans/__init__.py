"""Jobs that chain operators and models and persist their output: uploads, builds, training flows, scoring."""
