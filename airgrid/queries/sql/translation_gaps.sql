WITH texts AS (
    SELECT program_id, user_created, unnest(['title', 'subtitle', 'short_summary', 'summary']) AS text_field,
           unnest([title_en, subtitle_en, short_summary_en, summary_en]) AS en,
           unnest([title_vi, subtitle_vi, short_summary_vi, summary_vi]) AS vi
    FROM programs
), judged AS (
    SELECT *, NOT {blank:en} AS has_en, NOT {blank:vi} AS has_vi,
           has_en AND has_vi AND {key:{tidy:en}} = {key:{tidy:vi}} AS copied
    FROM texts
)
SELECT user_created, text_field, count(*) FILTER (NOT has_en AND NOT has_vi) AS neither_count,
       count(*) FILTER (has_en AND NOT has_vi) AS en_only_count,
       count(*) FILTER (has_vi AND NOT has_en) AS vi_only_count,
       count(*) FILTER (copied) AS copied_count, count(*) FILTER (has_en AND has_vi AND NOT copied) AS translated_count,
       coalesce(sum(airings) FILTER (copied OR has_en <> has_vi), 0)::BIGINT AS airings_affected
FROM judged LEFT JOIN (SELECT program_id, count(*) AS airings FROM {upcoming} GROUP BY ALL) USING (program_id)
GROUP BY ALL
