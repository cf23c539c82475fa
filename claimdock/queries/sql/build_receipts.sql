SELECT DISTINCT message_id, feed, run_at, mail_sender AS to_name, reply_to AS to_address,
       concat('Re:', subject) AS subject,
       CASE status
           WHEN 'loaded' THEN concat(
               '邮件数据处理成功', E'\r\n\r\n', nullif(errors, '') || E'\r\n',
               format('导入数据{}条,失败{}条，更新到最终表{}条',
                      ifnull(imported, 0), ifnull(failed, 0), ifnull(merged, 0)))
           WHEN 'open_failed' THEN concat(
               '邮件数据处理失败', E'\r\n', mail_sender, '---',
               strftime(mail_time, '%a, %d %b %Y %H:%M:%S +0800'), '---', file_name, '---打开附件失败')
           ELSE '邮件数据处理失败'
       END AS body
FROM load_ledger
WHERE reply_to IS NOT NULL AND status IN ('loaded', 'open_failed', 'empty_sheet')
