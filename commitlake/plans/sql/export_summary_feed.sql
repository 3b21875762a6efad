FROM ({{repo_summary}}) WHERE full_name = (SELECT arg_min(full_name, id) FROM repositories)
