FROM commits WHERE repo_id = (SELECT min(id) FROM repositories)
