SELECT object_name, row_count, coalesce(total, 0)::BIGINT AS measure_total
FROM (
    SELECT 'vw_top_contributors', count(*), sum(total_commits) FROM ({{top_contributors}})
    UNION ALL SELECT 'vw_monthly_commits', count(*), sum(active_contributors) FROM ({{monthly_commits}})
    UNION ALL SELECT 'vw_language_breakdown', count(*), sum(bytes) FROM languages
    UNION ALL SELECT 'vw_contributor_activity', count(*), sum(running_total) FROM ({{contributor_activity}})
    UNION ALL SELECT 'vw_repo_summary', count(*), sum(total_contributors) FROM ({{repo_summary}})
    UNION ALL SELECT 'contributor_summary', count(*), sum(total_commits) FROM ({{backfill_contributor_summary}})
    UNION ALL SELECT 'get_top_contributors', count(*), sum(total_commits) FROM ({{get_top_contributors}})
    UNION ALL SELECT 'get_commits_in_range', count(*), sum(length(message)) FROM ({{get_commits_in_range}})
    UNION ALL SELECT 'get_contributor_report', count(*), sum(months_active) FROM ({{contributor_totals}})
) AS probes (object_name, row_count, total)
