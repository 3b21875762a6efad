SELECT r.id AS repo_id, full_name, total_commits::VARCHAR AS total_commits,
       total_contributors::VARCHAR AS total_contributors,
       coalesce(format('{:,}', nullif(r.stars, 0)), '—') AS stars,
       coalesce(format('{:,}', nullif(r.forks, 0)), '—') AS forks,
       coalesce(format('{:,}', nullif(r.open_issues, 0)), '—') AS open_issues,
       (SELECT count(*) FROM languages l WHERE l.repo_id = r.id) AS lang_count
FROM repositories r JOIN ({{repo_summary}}) USING (full_name)
