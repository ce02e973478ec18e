"""Jobs that run whole pipelines and questions over a folder of input tables."""
