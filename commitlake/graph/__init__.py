"""Graph analytics over contributors, email addresses and repositories linked by commits."""
