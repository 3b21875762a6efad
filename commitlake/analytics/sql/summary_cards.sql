SELECT coalesce(arg_min(total_commits, repo_id), '—') AS total_commits,
       coalesce(arg_min(total_contributors, repo_id), '—') AS total_contributors,
       coalesce(arg_min(stars, repo_id), '—') AS stars,
       coalesce(arg_min(forks, repo_id), '—') AS forks,
       coalesce(arg_min(open_issues, repo_id), '—') AS open_issues,
       (SELECT count(*) FROM languages) AS lang_count
FROM ({{repo_summary_cards}})
